"""Repair the structure of conversations with the fewest, cheapest edits.

A sound conversation is empty or has an optional system turn followed by pairs of a user and an assistant
turn. Each turn gets the first fault that holds: ``blank`` (no character but white space), ``duplicate`` (role
and text seen earlier in the conversation) or ``truncated`` (the last such character is not ``.``, ``!`` or
``?``). Edits and their costs:

- K, keep a turn: 0
- R, give a turn the role user or assistant: 3
- D, delete a turn: 4; blank and duplicate turns have to go
- I, insert an empty user or assistant turn anywhere: 3
- a truncated turn that stays costs 3 more

The audit is the string of edits in order; of equally cheap ones, the least in ASCII order.

Spark brings each conversation down to one letter a turn. Hirschberg's method then finds the edits: from the
conversation's beginning to its middle, and from its end back to there, only the cheapest cost of each of four
states is kept (nothing yet, after a system, a user, an assistant turn). Where both meet, the audit-least of
the cheapest crossings is fixed, and both halves are solved the same way. Memory stays linear in the number of
turns. The edits are joined back to the texts, which never pass through Python for this.

Turns are ordered by ``turn`` (null first), then role and text. Null roles and texts count as empty; a role is
judged by its first letter. Repeated rows are duplicate turns. Rows without ``conv_id`` are left out; other
columns are ignored. An empty table gives empty results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.ordered_digest import joined_sha256
from tessera.session import pin

START, SYSTEM, USER, ASSISTANT = range(4)
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: Letters for turns: the role's initial (- for other roles), upper case (_) if truncated; x has to go. $ ends a conversation.
OTHER, GONE, END = "-", "x", "$"
_SOLID = r"[^\x20\x09-\x0D]"
_EDITS_DDL = "conv_id bigint, cost bigint, audit string, edits array<struct<row: int, edit: string, role: string>>"


def _next(state: int) -> int:
    """The state after a turn that takes whichever of the roles user and assistant is due."""
    return ASSISTANT if state == USER else USER


@lru_cache(None)
def _steps(turn: str) -> tuple[tuple[int, int, int, str], ...]:
    """Every way over one turn: state before, state after, cost and edits, insertions first. No list of edits
    begins another, so audits compare turn by turn."""
    best = {}
    for before in range(4):
        state, cost, edits = before, 0, ""
        for _ in range(3):  # a third insertion would lead back to an earlier state
            if turn == END:
                ways = [(START, 0, "")] if state in (START, ASSISTANT) else []
            else:
                extra, role = TRUNCATED * (turn.isupper() or turn == "_"), turn.lower()
                ways = [(state, DELETE, "D")]
                if turn != GONE:
                    ways.append((_next(state), REROLE + extra, "R"))
                if role == "s" and state == START:
                    ways.append((SYSTEM, KEEP + extra, "K"))
                if role == ("a" if state == USER else "u"):
                    ways.append((_next(state), KEEP + extra, "K"))
            for after, price, edit in ways:
                found = (cost + price, edits + edit)
                best[before, after] = min(best.get((before, after), found), found)
            state, cost, edits = _next(state), cost + INSERT, edits + "I"
    return tuple((before, after, *found) for (before, after), found in best.items())


def _forward(turns: str, begin: int, end: int, state: int) -> dict[int, tuple[int, int]]:
    """Per state after the turns: the least cost, and the place of its least audit among all states'."""
    reached = {state: (0, 0)}
    for at in range(begin, end):
        ways = {}
        for before, after, price, edits in _steps(turns[at]):
            if before in reached:
                cost, place = reached[before]
                way = (cost + price, place, edits)
                if after not in ways or way < ways[after]:
                    ways[after] = way
        order = sorted(ways, key=lambda after: ways[after][1:])
        reached = {after: (ways[after][0], place) for place, after in enumerate(order)}
    return reached


def _backward(turns: str, begin: int, end: int, state: int) -> dict[int, int]:
    """Per state before the turns: the least cost of reaching ``state`` after them."""
    left = {state: 0}
    for at in range(end - 1, begin - 1, -1):
        costs = {}
        for before, after, price, _ in _steps(turns[at]):
            if after in left and left[after] + price < costs.get(before, 1 << 60):
                costs[before] = left[after] + price
        left = costs
    return left


def _solve(turns: str, begin: int, end: int, before: int, after: int, out: list[str]) -> None:
    if end - begin == 1:
        out.append(next(edits for first, last, _, edits in _steps(turns[begin]) if (first, last) == (before, after)))
        return
    middle = (begin + end) // 2
    ahead, back = _forward(turns, begin, middle, before), _backward(turns, middle, end, after)
    crossing = min((state for state in ahead if state in back), key=lambda state: (ahead[state][0] + back[state], ahead[state][1]))
    _solve(turns, begin, middle, before, crossing, out)
    _solve(turns, middle, end, crossing, after, out)


def audit_of(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation given as one letter a turn."""
    cost = _backward(turns + END, 0, len(turns) + 1, START)[START]
    out: list[str] = []
    _solve(turns + END, 0, len(turns) + 1, START, START, out)
    return cost, "".join(out)


def edits_of(turns: str, audit: str) -> list[tuple[int | None, str, str | None]]:
    """Per edit the number of its turn (none if inserted), its letter and the role it gives, if any."""
    state, row, edits = START, 0, []
    for edit in audit:
        role = None
        if edit in "RI":
            state = _next(state)
            role = "user" if state == USER else "assistant"
        elif edit == "K":
            state = SYSTEM if turns[row].lower() == "s" else _next(state)
        edits.append((None if edit == "I" else row, edit, role))
        row += edit != "I"
    return edits


@lru_cache(100_000)
def _short_repair(turns: str) -> tuple[int, str, list]:
    return _repair(turns)


def _repair(turns: str) -> tuple[int, str, list]:
    cost, audit = audit_of(turns)
    return cost, audit, edits_of(turns, audit)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edit = pa.list_(pa.struct([("row", pa.int32()), ("edit", pa.string()), ("role", pa.string())]))
    for batch in batches:
        # Most conversations are short and alike once they are letters.
        found = [(_short_repair if len(turns) < 12 else _repair)(turns) for turns in batch.column("turns").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array([cost for cost, _, _ in found], pa.int64()), pa.array([audit for _, audit, _ in found], pa.string()),
             pa.array([[dict(zip(("row", "edit", "role"), one)) for one in edits] for _, _, edits in found], edit)],
            ["conv_id", "cost", "audit", "edits"])


def find_faults(turns: DataFrame) -> DataFrame:
    """conv_id, row (0, 1, ... in order), turn, role, text, ``fault`` (null if none), ``illegal`` (the roles of
    the turn before and of this one may not follow each other) and ``new_turn`` (first row with its number)."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    inside = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = (turns.filter("conv_id IS NOT NULL")
              .select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                      role.alias("role"), text.alias("text"))
              .withColumn("row", F.row_number().over(inside) - 1)
              .withColumn("pair", F.concat(F.lag(F.left("role", F.lit(1))).over(inside), F.left("role", F.lit(1))))
              .withColumn("new_turn", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(inside))))
    alike = Window.partitionBy("conv_id", F.xxhash64("role", "text"), F.xxhash64("text", "role")).orderBy("row")
    fault = (F.when(~F.col("text").rlike(_SOLID), "blank").when(F.row_number().over(alike) > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return placed.select("conv_id", "row", "turn", "role", "text", fault.alias("fault"),
                         F.coalesce(~F.col("pair").isin("su", "ua", "au"), F.lit(False)).alias("illegal"), "new_turn")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Repair ``turns`` (conv_id, turn, role, text). ``conversations`` (conv_id) may name conversations without
    any turn, which need no repair.

    Returns one row per conversation: conv_id, gaps (numbers missing between the first and the last turn),
    blank, duplicate, truncated and illegal (counts), cost and audit; and the repaired turns: conv_id, place (of
    the edit in the audit), edit, role and text."""
    faulty = pin(find_faults(turns), "conversation_faults")
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER)
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), GONE)
              .when(F.col("fault") == "truncated", F.when(letter == OTHER, "_").otherwise(F.upper(letter))).otherwise(letter))
    count = {name: F.count_if(F.col("fault").eqNullSafe(name)).alias(name) for name in ("blank", "duplicate", "truncated")}
    counted = faulty.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("bigint").alias("gaps"),
        *count.values(), F.count_if("illegal").alias("illegal"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("row", letter.alias("letter")))), lambda one: one["letter"]),
                     "").alias("turns"))
    repaired = pin(counted.select("conv_id", "turns").mapInArrow(_repaired, _EDITS_DDL), "conversation_edits")
    report = counted.drop("turns").join(repaired.drop("edits"), "conv_id")
    if conversations is not None:
        named = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
        report = named.join(report, "conv_id", "full").fillna(0).fillna("", "audit")
    edits = (repaired.select("conv_id", F.posexplode("edits").alias("place", "one"))
             .select("conv_id", "place", "one.row", "one.edit", F.col("one.role").alias("new_role")).filter("edit <> 'D'"))
    out = (edits.join(faulty.select("conv_id", "row", "role", "text"), ["conv_id", "row"], "left")
           .select("conv_id", "place", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    return report, out


def with_repaired_digests(report: DataFrame, repaired: DataFrame) -> DataFrame:
    """``report`` with ``repaired_sha256``, the checksum of the repaired ``role:text`` turns, joined by line breaks."""
    said = repaired.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("said"))
    return (report.join(joined_sha256(said, ["conv_id"], ["place"], "said", "\n"), "conv_id", "left")
            .select(*report.columns, F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))
