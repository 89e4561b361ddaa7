"""The trie of conversation openings: which first turns conversations share, and what sharing them saves.

Conversations are sequences of turns (role and text). A node stands for one distinct sequence of first
turns; its members are the conversations that begin with it. Training or serving many conversations that
share their beginning can then compute it once.

1. Every turn becomes a 128-bit id and a word count; texts are not moved again. Equal conversations
   collapse into one sequence with a count, so a conversation copied very often is one row.
2. Sequences are range-partitioned in lexicographic order. Each shard lays its turn ids out as padded
   matrices, some columns at a time, and sorts them with ``numpy.lexsort``. Where a row differs from the
   one before, a change mask, accumulated by OR from left to right, marks the nodes that start there.
   ``reduceat`` then sums counts, leaves and words for all nodes of a depth at once.
3. A shard also sees the last sequence before it and the first one after it. Nodes that those two share
   reach beyond the shard; their parts are added up afterwards. All sums count each node where it starts,
   so the parts can simply be added.

Turns are ordered by ``turn`` (null first), ties by role and then by turn id. Null roles and texts count as
empty. Rows without ``conv_id`` belong to no conversation and are left out. Repeated rows are turns of their
own. Without conversations there are no nodes. Other columns are ignored. A task holds the turn ids of whole
conversations (20 bytes a turn), never their texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.ordered_digest import joined_sha256
from tessera.llm.words import mix
from tessera.session import pin

WORD = r"[^\x20\x09-\x0D]+"
#: Turns that one shard lays out at most, but for a single longer conversation.
SHARD_TURNS = 1_000_000
#: Matrix columns laid out at a time.
COLUMNS = 16
#: Members are kept in lists by ranges of so many ids, so that a sequence held by very many has no long list.
MEMBER_RANGE = 4096

_NODES = pa.schema([("shard", pa.int32()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()),
                    ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()),
                    ("part_of", pa.int64()), ("parent_part_of", pa.int64()), ("end_a", pa.int64()), ("end_b", pa.int64())])
_NODES_DDL = ", ".join(f"{field.name} {'int' if field.type == pa.int32() else 'bigint'}" for field in _NODES)
_NO_CONV = np.iinfo(np.int64).max


def _sorted_rows(codes: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lexicographic order of distinct rows of codes (all above 0), and for each row in that order how
    many first codes it shares with the row before it."""
    order = np.argsort(length > 0, kind="stable")
    shared, group = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
    for at in range(0, int(length.max(initial=0)), COLUMNS):
        place = np.flatnonzero(length[order] > at)
        rows, column = order[place], at + np.arange(COLUMNS)
        cell = np.minimum(start[rows][:, None] + column, len(codes) - 1)
        matrix = np.where(column < length[rows][:, None], codes[cell], 0)
        goes_on = length[rows] > at + COLUMNS  # of equal rows, the one that ends comes first
        by = np.lexsort((goes_on, *matrix.T[::-1], group[place]))
        order[place], matrix = rows[by], matrix[by]
        parted = group[place][1:] != group[place][:-1]
        changed = np.logical_or.accumulate(np.column_stack((parted, matrix[1:] != matrix[:-1])), axis=1)
        shared[place[1:]] += (~changed[:, 1:]).sum(axis=1)
        group = np.cumsum(shared < at + COLUMNS)
    return order, shared


def _prefix_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit key of every prefix of a turn sequence, the empty one first."""
    place = np.arange(1, len(a) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    terms = mix(a.view(np.uint64) ^ mix(b.view(np.uint64) + place))
    return np.concatenate(([0], np.cumsum(terms, dtype=np.uint64))).astype(np.uint64).view(np.int64)


def shard_nodes(sequences: pa.Table, edges: pa.Table) -> pa.Table:
    """All nodes of one shard's distinct sequences. ``edges`` holds the sequences next to the shard; nodes
    shared with them carry ``part_of``, a key that is the same in every shard."""
    table = sequences.combine_chunks()
    around = [edges.column(name)[0].as_py() for name in ("before", "after")]
    before, after = (None if ids is None else np.array(ids, np.int64) for ids in around)
    lists = table.column("ids").combine_chunks()
    own = lists.flatten().to_numpy(zero_copy_only=False)
    length = np.diff(lists.offsets.to_numpy()) // 2
    head, foot = ([] if ids is None else [ids] for ids in (before, after))
    ids = np.concatenate([*head, own, *foot]).astype(np.int64)
    a, b = ids[::2].copy(), ids[1::2].copy()
    length = np.concatenate([[len(x) // 2 for x in head], length, [len(x) // 2 for x in foot]]).astype(np.int64)
    start = np.cumsum(length) - length
    mine = np.ones(len(length), bool)
    mine[:len(head)] = False
    mine[len(mine) - len(foot):] = False

    def of_rows(values: np.ndarray, other: int) -> np.ndarray:
        out = np.full(len(length), other, np.int64)
        out[mine] = values
        return out

    weight, first = of_rows(table.column("n").to_numpy(), 0), of_rows(table.column("first").to_numpy(), _NO_CONV)
    end_a, end_b = of_rows(table.column("a").to_numpy(), 0), of_rows(table.column("b").to_numpy(), 0)
    words = np.zeros(len(a) + 1, np.int64)
    mine_at = sum(len(x) // 2 for x in head)
    flat = table.column("words").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    words[mine_at + 1:mine_at + 1 + len(flat)] = flat
    words_before = np.cumsum(words)

    by_id = np.lexsort((b, a))
    codes = np.empty(len(a), np.int64)
    codes[by_id] = np.cumsum(np.concatenate(([1], (np.diff(a[by_id]) != 0) | (np.diff(b[by_id]) != 0)))[:len(a)])
    order, shared = _sorted_rows(codes, start, length)
    length, start, mine, weight, first = length[order], start[order], mine[order], weight[order], first[order]
    end_a, end_b = end_a[order], end_b[order]
    leaf = mine & (np.append(shared[1:], -1) < length)
    row_end = words_before[start + length]
    keys = {row: _prefix_keys(a[start[row]:start[row] + length[row]], b[start[row]:start[row] + length[row]])
            for row in np.flatnonzero(~mine)}

    shard, found = table.column("shard")[0].as_py(), []
    alive = np.arange(len(length))
    above, above_part, above_open = (np.zeros(len(length), kind) for kind in (np.int64, np.int64, bool))
    for depth in range(int(length.max(initial=0)) + 1):
        alive = alive[length[alive] >= depth]
        starts = shared[alive] < depth
        starts[0] = True
        heads = np.flatnonzero(starts)
        node = np.cumsum(starts) - 1
        longer = np.maximum(depth - 1, 0)

        def total(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values.astype(np.int64), heads)

        every_time = weight[alive] * (row_end[alive] - words_before[start[alive] + longer])
        once = mine[alive] * (row_end[alive] - words_before[start[alive] + np.maximum(longer, shared[alive])])
        convs, least = total(weight[alive]), np.minimum.reduceat(first[alive], heads)
        opened, part = np.zeros(len(heads), bool), np.zeros(len(heads), np.int64)
        for row, prefix in keys.items():
            if length[row] >= depth:
                at = node[np.searchsorted(alive, row)]
                opened[at], part[at] = True, prefix[depth]
        top = alive[heads]
        ends = mine[top] & (length[top] == depth)
        real = convs > 0
        columns = [np.full(len(heads), shard), np.full(len(heads), depth), least, above[top], convs,
                   total(mine[alive] & (length[alive] > depth) & (shared[alive] <= depth)), total(leaf[alive]),
                   total(every_time - once), part, above_part[top], end_a[top], end_b[top]]
        hidden = {3: np.full(len(heads), depth == 0) | above_open[top], 8: ~opened, 9: ~above_open[top], 10: ~ends, 11: ~ends}
        found.append(pa.Table.from_arrays(
            [pa.array(column[real], field.type, mask=hidden[i][real] if i in hidden else None)
             for i, (column, field) in enumerate(zip(columns, _NODES))], schema=_NODES))
        above[alive], above_part[alive], above_open[alive] = least[node], part[node], opened[node]
    return pa.concat_tables(found)


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation its turn ids (two numbers a turn) and the words of each turn."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    turn = F.struct(F.col("turn"), role.alias("role"), F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"),
                    F.regexp_count(text, F.lit(WORD)).alias("words"))
    found = (turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id"), turn.alias("one"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns")))
    if conversations is not None:
        named = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
        found = named.join(found, "conv_id", "full")
    return found.select("conv_id", F.expr("coalesce(flatten(transform(turns, t -> array(t.a, t.b))), array())").cast(
        "array<bigint>").alias("ids"), F.expr("coalesce(turns.words, array())").cast("array<int>").alias("words"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                shard_turns: int = SHARD_TURNS) -> tuple[DataFrame, DataFrame]:
    """The trie of ``turns`` (conv_id, turn, role, text). ``conversations`` (conv_id) may name conversations
    without any turn; they end at the root.

    Returns its nodes and the conversations that end at each. Nodes: conv_id (the smallest member, which
    with depth names the node), depth, parent_conv_id, n_convs, n_children, n_leaves (childless nodes in the
    subtree) and saved_tokens (words that members need not repeat, over the subtree). Ends: conv_id and depth
    of the node, part (a range of ids) and members, a sorted list."""
    spark = turns.sparkSession
    parts = pin(_sequences(turns, conversations)
                .groupBy(F.xxhash64("ids").alias("a"), F.xxhash64(F.lit(1), "ids").alias("b"),
                         F.expr(f"conv_id div {MEMBER_RANGE}").alias("part"))
                .agg(F.any_value("ids").alias("ids"), F.any_value("words").alias("words"),
                     F.sort_array(F.collect_list("conv_id")).alias("members")), "trie_parts")
    size = parts.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, -(-size // shard_turns))
    distinct = (parts.groupBy("a", "b")
                .agg(F.any_value("ids").alias("ids"), F.any_value("words").alias("words"),
                     F.sum(F.size("members")).alias("n"), F.min(F.col("members")[0]).alias("first")))
    ranged = pin(distinct.repartitionByRange(shards, "ids").withColumn("shard", F.spark_partition_id()), "trie_shards")
    # One row per shard, so one task puts them in order.
    in_order = Window.orderBy("shard")
    edges = (ranged.groupBy("shard").agg(F.min("ids").alias("low"), F.max("ids").alias("high"))
             .select("shard", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after")))
    found = pin(ranged.groupBy("shard").cogroup(edges.groupBy("shard")).applyInArrow(shard_nodes, _NODES_DDL), "trie_nodes")

    open_ = found.filter("part_of IS NOT NULL")
    merged = open_.groupBy("depth", "part_of", "parent_part_of").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("end_a").alias("end_a"), F.max("end_b").alias("end_b"))
    parents = merged.select((F.col("depth") + 1).alias("depth"), F.col("part_of").alias("parent_part_of"),
                            F.col("conv_id").alias("parent"))
    # Each shard gets its own copy of the few nodes that reach beyond it, so no parent is a hot join key.
    in_shard = (open_.select("shard", (F.col("depth") + 1).alias("depth"), F.col("part_of").alias("parent_part_of"))
                .join(parents, ["depth", "parent_part_of"]))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "end_a", "end_b"]
    whole = (found.filter("part_of IS NULL").join(in_shard, ["shard", "depth", "parent_part_of"], "left")
             .withColumn("parent_conv_id", F.coalesce("parent", "parent_conv_id")))
    nodes = whole.select(*columns).unionByName(
        merged.join(parents, ["depth", "parent_part_of"], "left").withColumnRenamed("parent", "parent_conv_id").select(*columns))
    ends = (nodes.filter("end_a IS NOT NULL").select("conv_id", "depth", F.col("end_a").alias("a"), F.col("end_b").alias("b"))
            .join(parts.select("a", "b", "part", "members"), ["a", "b"]).drop("a", "b"))
    return nodes.drop("end_a", "end_b"), ends


def with_end_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """``nodes`` with ``ends_sha256``, the checksum of the comma-joined ids of the conversations that end
    there (of an empty text if none does), to compare two tries."""
    listed = ends.select("conv_id", "depth", "part", F.array_join(F.col("members").cast("array<string>"), ",").alias("ids"))
    sums = joined_sha256(listed, ["conv_id", "depth"], ["part"], "ids", ",")
    return (nodes.join(sums, ["conv_id", "depth"], "left")
            .select(*nodes.columns, F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
