"""Shards of near-equal bytes from sampled splitters.

Rows are ordered by a hash of their text, so equal texts lie together. A size-weighted sample of those
keys gives splitters at equal quantiles of bytes, which cut the key space into many small ranges.
The bytes of each range are then summed exactly; a range far over its share (a text with very many
copies) is subdivided by document id. Whole ranges, in key order, fill one shard after the other.

No step sorts or gathers the corpus: texts are read once to get size and hash, the sample has a fixed
expected size, and rows are numbered inside ranges, each a small part of a shard.

Null texts have size 1 and the checksum of an empty text. Repeated rows stay and get slots of their
own; an empty table gives no rows. Only the id and text columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import pin
from tessera.sources.tables import read_table

#: Splitters cut the keys into this many ranges (a power of two), whatever the input's size.
RANGES = 4096
#: Expected number of sampled keys per range.
SAMPLES_PER_RANGE = 8


def sample_splitters(keys: DataFrame, total: int, ranges: int = RANGES) -> list[int]:
    """``ranges - 1`` keys at equal quantiles of size. A row is drawn with a chance in proportion to its
    size, from a hash of its id, so reruns draw the same rows; a row larger than a whole step is always
    drawn and counts with its size."""
    step = max(1, total // (ranges * SAMPLES_PER_RANGE))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("splitters")), F.lit(step))
    drawn = sorted((row["key"], max(step, row["size"]))
                   for row in keys.filter(chance < F.col("size")).select("key", "size").toLocalIterator())
    weight, reached, splitters = sum(size for _, size in drawn), 0, []
    for key, size in drawn:
        reached += size
        while len(splitters) < ranges - 1 and reached * ranges >= weight * (len(splitters) + 1):
            splitters.append(key)
    return splitters + [2 ** 63 - 1] * (ranges - 1 - len(splitters))


def range_of(key: Column, splitters: list[int]) -> Column:
    """How many splitters are at most ``key``, by halving steps over a constant array."""
    steps, step = [], (len(splitters) + 1) // 2
    while step:
        steps.append(step)
        step //= 2
    bounds = F.lit(splitters)
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0),
                       lambda at, step: F.when(F.element_at(bounds, at + step) <= key, at + step).otherwise(at))


def shard_by_bytes(docs: DataFrame, shards: int = 16, ranges: int = RANGES) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (0, 1, ... within the shard) of every document."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keys = pin(docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                           F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")), "shard_keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    share = max(1, total // ranges)
    ranged = keys.withColumn("range", range_of(F.col("key"), sample_splitters(keys, total, ranges)))
    # One row per range: small whatever the corpus holds.
    pieces = (ranged.groupBy("range").agg(F.sum("size").alias("range_bytes"))
              .select("range", F.greatest(F.lit(1), F.expr(f"range_bytes div {4 * share}")).alias("pieces")))
    cut = (ranged.join(F.broadcast(pieces), "range")
           .withColumn("piece", F.when(F.col("pieces") == 1, F.lit(0).cast("bigint"))
                       .otherwise(F.pmod(F.xxhash64("doc_id", F.lit("piece")), F.col("pieces"))))
           .drop("pieces"))
    in_order = Window.orderBy("range", "piece")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    # At most a few rows per range, so one task orders them.
    placed = (cut.groupBy("range", "piece").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
              .withColumn("middle", F.coalesce(F.sum("bytes").over(before), F.lit(0)) + F.col("bytes") / 2)
              .withColumn("shard", F.least(F.lit(shards - 1), F.floor(F.col("middle") * shards / max(1, total)))
                          .cast("int"))
              .withColumn("first_slot", F.coalesce(F.sum("rows").over(
                  Window.partitionBy("shard").orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0)))
              .select("range", "piece", "shard", "first_slot"))
    in_piece = F.row_number().over(Window.partitionBy("range", "piece").orderBy("key", "doc_id")) - 1
    return (cut.withColumn("in_piece", in_piece).join(F.broadcast(placed), ["range", "piece"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("in_piece")).alias("slot")))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write each document into the folder of its shard; files follow slots, so they can be read in order."""
    part = F.expr(f"slot div {rows_per_file}")
    (docs.join(assigned.select("doc_id", "shard", "slot"), "doc_id")
     .repartition("shard", part).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def run_byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    return (shard_by_bytes(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
