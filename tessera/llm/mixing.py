"""Mix sources to target weights by fixed-length blocks of words.

1. The words of a source, document after document, are packed into blocks of equal length; only the
   last block of a source may be shorter.
2. A source's target decides how many of its blocks the mix takes. The mix is made in output shards
   of equal length: for each shard, the number of blocks of every source is a multinomial draw over
   what the sources still have to give, so shards look alike and every target is met to the word.
3. A source's n-th slot takes the n-th block of a pseudorandom permutation of its blocks, a new one
   for each pass over the source. Slots and blocks are then joined on (source, block).

All draws come from fixed seeds and exact counts, and documents are laid out by their ids, so reruns agree
however the input is split. Only counts per source reach the
driver. Texts are split into words where they lie and are not moved to compute the mix.

A null source is a source of its own, after all others; null texts have no words and are never taken.
Rows that repeat a document id are mixed as rows of their own; ``mixed_documents``, which finds texts by
id, gives each of them the words taken from any, and leaves out rows without an id. Empty tables give
empty results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import in_slices, texts_of, words_of
from tessera.session import pin
from tessera.sources.tables import read_table

BLOCK_WORDS = 128
SHARD_BLOCKS = 16_384
#: Words per stretch of a source that one task lays out.
STRETCH_WORDS = 4_000_000
MOST_PASSES = 2


def target_sizes(sizes: Sequence[int], weights: Sequence[float], total: float,
                 most_passes: float = MOST_PASSES) -> list[float]:
    """Share ``total`` by weight. No target exceeds ``most_passes`` times its source's size; what is
    above goes to the others by weight, until none is above."""
    targets, open_, left = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size], total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        above = [i for i in open_ if weights[i] * unit > most_passes * sizes[i]]
        for i in above or open_:
            targets[i] = most_passes * sizes[i] if above else weights[i] * unit
            left -= targets[i]
        open_ = [i for i in open_ if i not in above] if above else []
    return targets


def shard_counts(quotas: Sequence[int], shard_blocks: int, seed: int) -> Iterator[np.ndarray]:
    """Per output shard the number of blocks of each source: multinomial draws over the quotas left."""
    rng, left = np.random.default_rng(seed), np.array(quotas, np.int64)
    while left.sum():
        counts = np.zeros_like(left)
        while (missing := min(shard_blocks, left.sum()) - counts.sum()) > 0:
            free = left - counts
            counts += np.minimum(rng.multinomial(missing, free / free.sum()), free)
        left -= counts
        yield counts


def permuted(index: np.ndarray, size: int, seed: int) -> np.ndarray:
    """The images of ``index`` under a pseudorandom permutation of 0 .. size-1: a Feistel network over
    the next power of four, walked until the image falls inside."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & low
        for turn in range(6):
            key = np.uint64(((seed * 6 + turn + 1) * 0x9E3779B97F4A7C15) % (1 << 64))
            f = (right + key) * np.uint64(0xBF58476D1CE4E5B9)
            f = (f ^ (f >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((f >> np.uint64(32)) & low)
        return (left << np.uint64(half)) | right

    out = once(index.astype(np.uint64))
    while (outside := out >= size).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """doc_id, source and ``size``, the number of words of the text."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"),
                 pa.array(words_of(texts_of(batch.column("text"))).per_text.astype(np.int64))],
                ["doc_id", "source", "size"])
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"),
                        F.col("text").cast("string").alias("text"))
            .mapInArrow(counted, "doc_id bigint, source string, size bigint"))


def _slots(spark: SparkSession, sizes: Sequence[int], targets: Sequence[float], block_words: int,
           shard_blocks: int, seed: int) -> DataFrame:
    """Every slot of the mix: output shard, position, source number, pass, block and words taken."""
    takes = [round(target) for target in targets]
    full = [size // block_words for size in sizes]
    blocks = [math.ceil(size / block_words) for size in sizes]

    def quota(source: int) -> int:
        """Whole passes take every block; a last, partial pass takes as many as its words need."""
        if not sizes[source]:
            return 0
        passes, rest = divmod(takes[source], sizes[source])
        return passes * blocks[source] + math.ceil(rest / block_words)

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard, given, counts in zip(frame["shard"], frame["given"], frame["counts"]):
                at = 0
                for source, (first, count) in enumerate(zip(given, counts)):
                    if not count:
                        continue
                    slot = np.arange(first, first + count)
                    turn, index = slot // blocks[source], slot % blocks[source]
                    block = index.copy()  # a short last block is the last slot of its pass
                    for one in np.unique(turn):
                        mine = (turn == one) & (index < full[source])
                        block[mine] = permuted(index[mine], full[source], seed + 1000 * source + int(one))
                    left = takes[source] - turn * sizes[source] - index * block_words
                    yield pd.DataFrame({"shard": shard, "position": np.arange(at, at + count), "source_no": source,
                                        "pass": turn, "block": block, "take": np.minimum(left, block_words)})
                    at += count

    given, plan = np.zeros(len(sizes), np.int64), []
    for shard, counts in enumerate(shard_counts([quota(i) for i in range(len(sizes))], shard_blocks, seed)):
        plan.append((shard, given.tolist(), counts.tolist()))
        given = given + counts
    return (spark.createDataFrame(plan, "shard long, given array<long>, counts array<long>")
            .repartition(max(1, min(len(plan), spark.sparkContext.defaultParallelism * 4)), "shard")
            .mapInPandas(fill, "shard long, position long, source_no int, pass int, block long, take long"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS,
                seed: int = 17, stretch_words: int = STRETCH_WORDS) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``share`` times all words. Sources, ordered by code point with null last, weigh
    ``weights``, repeated as needed.

    Returns the documents (row, doc_id, source, size, source_size, target) and the pieces that the mix
    takes: output shard, position of the block in it, pass, and words ``first_word`` up to, not with,
    ``end_word`` of a document's row."""
    spark = docs.sparkSession
    sized = pin(count_words(docs).withColumn("row", F.monotonically_increasing_id()), "mix_sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()  # one row per source
    found.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    sizes = [row["size"] for row in found]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(found))], share * sum(sizes))
    sources = F.broadcast(spark.createDataFrame(
        [(row["source"], i, sizes[i], float(targets[i]), max(1, sizes[i] // stretch_words))
         for i, row in enumerate(found)],
        "its_source string, source_no int, source_size long, target double, stretches long"))
    placed = (sized.join(sources, F.col("source").eqNullSafe(F.col("its_source"))).drop("its_source")
              .withColumn("stretch", F.pmod(F.xxhash64("doc_id"), F.col("stretches"))))
    # A source is laid out in stretches of a few million words, one after the other.
    before = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (placed.groupBy("source_no", "stretch").agg(F.sum("size").alias("words"))
                 .select("source_no", "stretch", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("stretch_start")))
    inside = Window.partitionBy("source_no", "stretch").orderBy("doc_id", "size", "row")
    laid = (placed.filter("size > 0")
            .withColumn("start", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
            .join(stretches, ["source_no", "stretch"])
            .withColumn("start", F.col("start") + F.col("stretch_start")))
    parts = laid.select("row", "doc_id", "source_no", "start", "size", F.explode(F.sequence(
        F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}"))).alias("block"))
    slots = _slots(spark, sizes, targets, block_words, shard_blocks, seed)
    first = F.greatest(F.lit(0), F.col("block") * block_words - F.col("start"))
    end = F.least(F.col("size"), F.col("block") * block_words + F.col("take") - F.col("start"))
    pieces = (parts.join(slots.hint("shuffle_merge"), ["source_no", "block"])
              .select("shard", "position", "pass", "source_no", "row", "doc_id", first.alias("first_word"), end.alias("end_word"))
              .filter("end_word > first_word"))
    return placed.select("row", "doc_id", "source", "size", "source_size", "target"), pieces


def _cut(texts: pa.Array, runs: list[list[dict]]) -> list[str]:
    """The words of each text that its runs name; runs that do not meet are parted by a line break."""
    whole = texts_of(texts)
    words = words_of(whole)
    at, out = np.concatenate(([0], np.cumsum(words.per_text))), []
    for i, of_text in enumerate(runs):
        merged: list[list[int]] = []
        for run in sorted(of_text, key=lambda run: run["first_word"]):
            end = min(run["end_word"], int(words.per_text[i]))
            if merged and merged[-1][1] >= run["first_word"]:
                merged[-1][1] = max(merged[-1][1], end)
            elif run["first_word"] < end:
                merged.append([run["first_word"], end])
        out.append("\n".join(
            whole.data[words.start[at[i] + a]:words.end[at[i] + b - 1]].tobytes().decode("utf-8", "replace")
            for a, b in merged))
    return out


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: for each pass one row per document taken, its text cut to the words taken,
    with the columns of ``docs`` (``n_chars`` is counted anew)."""
    _, pieces = mix_sources(docs, **options)
    taken = (pieces.groupBy("doc_id", "pass")
             .agg(F.collect_list(F.struct("first_word", "end_word")).alias("_runs")).drop("pass"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            at = batch.schema.get_field_index("text")
            texts = pa.array(_cut(batch.column("text"), batch.column("_runs").to_pylist()), pa.string())
            kept = batch.set_column(at, "text", texts)
            yield kept.select([name for name in kept.schema.names if name != "_runs"])

    out = docs.join(taken.hint("shuffle_merge"), "doc_id").select(*docs.columns, "_runs").mapInArrow(cut, docs.schema)
    return out.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in docs.columns else out


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    documents, pieces = mix_sources(read_table(spark, tables_dir, "documents"))
    taken = pieces.groupBy("row").agg(F.sum(F.col("end_word") - F.col("first_word")).alias("taken"))
    return (documents.join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"))
