"""Operators whose results can be worked out by plain Python on small rows."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import (decontamination, license_scan, mixing, near_duplicates, quality_rules, sharding, token_store)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_token_store_matches_plain_encoding(odd_docs, no_docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    got = sorted(token_store.store_and_digest(odd_docs).collect(), key=lambda row: row["start"])
    texts = Counter((row["doc_id"], row["text"]) for row in odd_docs.collect())
    start, expected = 0, {}
    for doc_id, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected[doc_id] = (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
    for row in got:
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, *expected[row["doc_id"]])
        start += row["n_tokens"]
    assert [row["doc_id"] or 0 for row in got] == sorted(row["doc_id"] or 0 for row in got) and len(got) == 11
    assert token_store.store_and_digest(no_docs).count() == 0


@pytest.mark.parametrize("text", ["", " ", "a  b", "a\n\nb", " lead", "trail ", "tab\tx", "\x1c a", "it's 12!!\nÉté", "a \n",
                                  "a Straße, ñandú!?\nça 中文。 rock'n'roll's end's' x² ½ ª, naïve\u0301 e\u0301, <|endoftext|>"])
def test_remembered_words_encode_like_whole_texts(text):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_store.Encoder(file.read())
    whole = np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert encoder.encode([text, "other words", text]) == [whole, encoder.encode(["other words"])[0], whole]


def _shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(spark, odd_docs, no_docs):
    rng = np.random.default_rng(1)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(120):  # copies of one text, each changed in its own places
        words = list(base)
        for at in rng.integers(0, 120, i % 6):
            words[at] = f"n{rng.integers(1e9)}"
        rows.append((100 + i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(
        odd_docs.filter("doc_id IS NOT NULL AND doc_id <> 9").select("doc_id", "text"))
    sets = {row["doc_id"]: _shingles(row["text"]) for row in docs.collect()}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    got = {row["doc_id"]: row for row in near_duplicates.near_duplicates(docs, 85).collect()}
    assert {i: row["component_id"] for i, row in got.items()} == {i: top(i) for i in sets}
    assert {i: row["n_shingles"] for i, row in got.items()} == {i: len(one) for i, one in sets.items()}
    assert near_duplicates.near_duplicates(odd_docs).count() == 11
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_shards_are_even_and_gapless(spark, odd_docs, no_docs):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "one text with many copies")
                                    .otherwise(F.repeat(F.lit("ab"), (F.col("id") % 40).cast("int"))).alias("text"))
    rows = sharding.shard_by_bytes(docs).collect()
    sizes, slots = Counter(), {}
    for row in rows:
        sizes[row["shard"]] += row["size"]
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert len(rows) == 6000 and len(sizes) == 16
    assert max(sizes.values()) < 1.1 * min(sizes.values())
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert sharding.shard_by_bytes(odd_docs).count() == 11 and sharding.shard_by_bytes(no_docs).count() == 0


def test_mix_meets_every_target(spark, odd_docs, no_docs):
    docs = spark.range(900).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").when(F.col("id") % 9 == 0, "small").alias("source"),
        F.array_join(F.transform(F.sequence(F.lit(0), F.col("id") % 50), lambda i: F.concat(F.lit("w"), i)), " ").alias("text"))
    documents, pieces = mixing.mix_sources(docs, block_words=16, shard_blocks=100)
    taken = {row["row"]: row["n"] for row in pieces.groupBy("row").agg(F.sum(F.expr("end_word - first_word")).alias("n")).collect()}
    by_source, targets = Counter(), {}
    for row in documents.collect():
        assert taken.get(row["row"], 0) <= 2 * row["size"]
        by_source[row["source"]] += taken.get(row["row"], 0)
        targets[row["source"]] = round(row["target"])
    assert dict(by_source) == targets
    mixed = mixing.mixed_documents(docs, block_words=16, shard_blocks=100)
    assert sum(len(row["text"].split()) for row in mixed.collect()) == sum(targets.values())
    assert mixing.mixed_documents(odd_docs).columns == odd_docs.columns and mixing.mixed_documents(odd_docs).count() > 0
    assert mixing.mixed_documents(no_docs).count() == 0


def test_mix_does_not_depend_on_partitions(spark):
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 > 0, "big").alias("source"),
                                   F.repeat(F.lit("word "), (1 + F.col("id") % 40).cast("int")).alias("text"))

    def amounts(parts):
        documents, pieces = mixing.mix_sources(docs.repartition(parts), block_words=16, shard_blocks=100, stretch_words=900)
        taken = pieces.groupBy("row").agg(F.sum(F.expr("end_word - first_word")).alias("taken"))
        return sorted(map(tuple, documents.join(taken, "row", "left").select("doc_id", F.coalesce("taken", F.lit(0))).collect()))
    assert amounts(2) == amounts(5)


def test_permutation_hits_every_index():
    for size in (1, 2, 5, 64, 1000):
        assert sorted(mixing.permuted(np.arange(size), size, 3)) == list(range(size))


def test_rules_policies_and_ablation(odd_docs, no_docs):
    words = [b"a", b"b", b"c", b"a", b"b", b"c", b"d"]
    assert quality_rules.words_in_repeats(words) == 6 and quality_rules.words_in_repeats(words[:2]) == 0
    assert quality_rules.words_in_repeats([b"a"] * 5) == 5
    assert quality_rules.measure("a b\n#x\na b\n \n")[:5] == (5, 6, 1, 3, 1)
    ledger = quality_rules.rule_ledger(odd_docs).cache()
    failed = {row["rule"]: row for row in quality_rules.ablation(ledger, quality_rules.PROSE).collect()}
    assert failed["few_words"]["n_failed"] == ledger.filter("n_words < 50").count()
    for rule in quality_rules.PROSE.rules:
        others = quality_rules.Policy("others", tuple(r for r in quality_rules.PROSE.rules if r != rule))
        more = (quality_rules.apply_policy(ledger, others).filter("kept").count()
                - quality_rules.apply_policy(ledger, quality_rules.PROSE).filter("kept").count())
        assert failed[rule]["n_failed_alone"] == more
    assert quality_rules.rule_ledger(no_docs).count() == 0


def test_licenses_are_found_anywhere(spark, odd_docs, no_docs):
    filler = " ".join(f"w{i}" for i in range(400))
    rows = [(i, f"{filler[:40 * i]} {text.upper() if i % 2 else text} {filler}") for i, text in
            enumerate(license_scan.TEMPLATES.values())] + [(99, "the license of the software " + filler)]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert set(enumerate(license_scan.TEMPLATES)) <= {(row["doc_id"], row["license"]) for row in got}
    assert 99 not in {row["doc_id"] for row in got}
    assert license_scan.scan_licenses(odd_docs).count() == license_scan.scan_licenses(no_docs).count() == 0


def test_leaks_are_found_and_clean_texts_left(spark, odd_docs, no_docs):
    rng = np.random.default_rng(4)
    word = [f"{a}{b}" for a in ("ka", "lo", "mi", "ru", "te") for b in range(80)]
    items = [(i, " ".join(rng.choice(word, 30))) for i in range(12)]
    rows = [(i, " ".join(rng.choice(word, 200)) + " " + (items[i % 12][1] if i < 24 else "") + " tail") for i in range(80)]
    benchmark = spark.createDataFrame(items + [(50, None), (51, "")], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    got = {(row["doc_id"], row["item_id"]) for row in decontamination.find_leaks(docs, benchmark).collect()}
    assert got == {(i, i % 12) for i in range(24)}
    assert decontamination.find_leaks(no_docs, benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontamination.common_subsequence([1, 2, 3, 4], [2, 9, 4, 3]) == 2


def test_copies_do_not_hide_benchmark_items(spark):
    """Items and documents are made up for the test."""
    rng = np.random.default_rng(5)
    plain, asked = [f"w{i}" for i in range(3000)], [f"q{i}" for i in range(400)]
    items = [" ".join(rng.choice(asked + plain[:300], size)) for size in (15, 1000, 2, 40)]

    def text(*held):
        words = rng.choice(plain, 300).tolist()
        for item in held:
            words.insert(int(rng.integers(len(words))), items[item])
        return " ".join(words)

    expected = {(i, item) for i in range(200) for item in range(4) if (item == 0 and i % 10) or i % 50 == item}
    docs = spark.createDataFrame([(i, text(*[item for item in (1, 3, 2, 0) if (i, item) in expected])) for i in range(200)],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(row["doc_id"], row["item_id"]) for row in decontamination.find_leaks(docs, benchmark).collect()}
    assert expected - got == set()
    assert {pair for pair in got - expected if pair[1] != 2} == set()


def test_reworded_items_are_found_whatever_the_blocks_of_items(spark):
    """Items and documents are made up for the test. A fifth of each item's words are replaced."""
    rng = np.random.default_rng(6)
    plain = [f"w{i}" for i in range(4000)]
    items = [rng.choice(plain, 40).tolist() for _ in range(60)]
    rows = []
    for i in range(240):
        words = rng.choice(plain, 400).tolist()
        if i < 60:
            held = [rng.choice(plain) if at in set(rng.choice(40, 8, replace=False).tolist()) else word
                    for at, word in enumerate(items[i])]
            words[200:200] = held
        rows.append((i, " ".join(words), "x", 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string, part int")
    benchmark = spark.createDataFrame([(i, " ".join(item), 0) for i, item in enumerate(items)],
                                      "item_id long, text string, doc_id int")
    found = [{tuple(row) for row in decontamination.find_leaks(docs, benchmark, item_block=size)
              .select("doc_id", "item_id", "common", "near_word").collect()} for size in (7, 60)]
    assert found[0] == found[1]
    got = {row[:2] for row in found[0]}
    assert len(got & {(i, i) for i in range(60)}) >= 54
    assert got <= {(i, i) for i in range(60)}
