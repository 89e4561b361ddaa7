"""Operators on conversations against plain Python on small rows. All turns are made up for the tests."""

import hashlib
import re

import numpy as np

from tessera.llm import conversation_repair, conversation_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TURNS = "conv_id long, turn long, role string, text string, shard string"


def _trie(convs):
    nodes = {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    own = {path: (len(members) - 1) * len(WORD.findall(path[-1][1])) if path else 0 for path, members in nodes.items()}
    parents = {path[:-1] for path in nodes if path}
    for path, members in nodes.items():
        below = [other for other in nodes if other[:len(path)] == path]
        ends = ",".join(map(str, sorted(c for c in members if len(convs[c]) == len(path))))
        yield (min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
               sum(len(other) == len(path) + 1 for other in below), sum(other not in parents for other in below),
               sum(own[other] for other in below), hashlib.sha256(ends.encode()).hexdigest())


def test_trie_matches_brute_force_in_any_number_of_shards(spark):
    rng = np.random.default_rng(2)
    convs = {c: [(str(rng.choice(["user", "assistant", ""])), "one two  three"[:int(rng.choice([0, 3, 14]))])
                 for _ in range(rng.integers(0, 6))] for c in range(120)}
    convs.update({200 + i: [("user", "hi")] * 40 + [("user", str(i))] * (i % 3) for i in range(9)})
    convs[9000] = convs[10000] = convs[20]
    rows = [(c, None if at == 0 else at, role or None, text or None, "x") for c, turns in convs.items()
            for at, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "x")], TURNS).repartition(4)
    listed = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    expected = sorted(_trie(convs), key=str)
    for shard_turns in (1_000_000, 30):
        got = conversation_trie.with_end_digests(*conversation_trie.prefix_trie(turns, listed, shard_turns))
        assert sorted(map(tuple, got.collect()), key=str) == expected
    nodes, ends = conversation_trie.prefix_trie(turns.limit(0))
    assert nodes.count() == ends.count() == 0


COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}


def _all_repairs(turns):
    """Every audit of at most two insertions in a row that gives a sound conversation, with its cost."""
    def walk(at, roles, audit, cost, inserted):
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            yield cost, audit
        if inserted < 2:
            for role in "ua":
                yield from walk(at, roles + role, audit + "I", cost + 3, inserted + 1)
        if at < len(turns) and re.fullmatch("s?(ua)*u?", roles):
            role, late = turns[at].lower(), 3 * (turns[at] in "SUA_")
            yield from walk(at + 1, roles, audit + "D", cost + 4, 0)
            if role != "x":
                yield from walk(at + 1, roles + role, audit + "K", cost + late, 0)
                for new in "ua":
                    yield from walk(at + 1, roles + new, audit + "R", cost + 3 + late, 0)
    return walk(0, "", "", 0, 0)


def test_audits_match_brute_force():
    rng = np.random.default_rng(3)
    for turns in ["", *("".join(rng.choice(list("suaSUA-_x"), rng.integers(1, 5))) for _ in range(250))]:
        assert conversation_repair.audit_of(turns) == min(_all_repairs(turns)), turns
    long = "s" + "ua" * 3000 + "a"
    assert conversation_repair.audit_of(long) == (3, "K" * 6001 + "IK")


def test_repair_reports_faults_and_rebuilds_turns(spark):
    rows = [(1, None, "system", "Be brief.", "x"), (1, 1, "user", "Hi.", "x"), (1, 3, "user", "Hi.", "x"), (1, 3, "assistant", "Hello", "x"),
            (2, 5, None, None, "x"), (2, 5, "assistant", " Yes! \n", "x"), (None, 1, "user", "Lost.", "x")]
    turns, listed = spark.createDataFrame(rows, TURNS), spark.createDataFrame([(1,), (2,), (3,)], "conv_id long")
    report, repaired = conversation_repair.repair_conversations(turns, listed)
    rebuilt = {1: "system:Be brief.\nuser:Hi.\nassistant:Hello", 2: "user:\nassistant: Yes! \n", 3: ""}
    # Turn 3 has its assistant row first, so the repeated question comes last.
    assert sorted(map(tuple, conversation_repair.with_repaired_digests(report, repaired).collect())) == [
        (conv, *counts, hashlib.sha256(rebuilt[conv].encode()).hexdigest()) for conv, *counts in [
            (1, 1, 0, 1, 1, 0, 7, "KKKD"), (2, 0, 1, 0, 0, 1, 7, "DIK"), (3, 0, 0, 0, 0, 0, 0, "")]]
    assert conversation_repair.repair_conversations(turns.limit(0))[0].count() == 0
