"""Near-duplicate documents by b-bit MinHash.

1. Every text becomes a set of word shingles with 156 minima (MinHash). Six minima at a time make a
   band; of every minimum only the two lowest bits are kept, packed into five 64-bit numbers.
2. Texts with equal sets are one text from here on, so thousands of copies cost as much as one.
3. Texts that agree in a band are candidates. A bucket of a band is first compared with one of its
   members only, the one that meets most others. What is linked by that needs no further comparison;
   members outside the pivot's group are then compared with all members of other groups. So a large
   group of near copies takes as many comparisons as it has members, and no bucket is cut short. Shingles
   that only one of these texts has bound how alike it can be to any other, which rules out most
   pairs of copies that were each changed in their own way.
4. Candidates are estimated by counting equal bits, corrected for chance collisions, and confirmed on
   their full shingle sets. Connected groups get the smallest document id as their class.

Two texts at similarity 0.8 miss each other in all bands with a chance of 4 in 10,000; at 0.85 it is 5 in a
million. The estimate is given four standard errors of room.

Null and blank texts have no shingles and stay alone. Rows repeating a document id are linked by
their own text. Rows without an id stay alone, without a class. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import in_slices, mix, shingle_sets
from tessera.session import pin
from tessera.sources.tables import read_table

BANDS, BAND_ROWS, KEPT_BITS = 26, 6, 2
_MINIMA = BANDS * BAND_ROWS
_PER_NUMBER = 64 // KEPT_BITS
_NUMBERS = -(-_MINIMA // _PER_NUMBER)
_RNG = np.random.default_rng(2024)
_FACTORS = _RNG.integers(1, 1 << 32, _MINIMA, np.uint32) | np.uint32(1)
_SHIFTS = _RNG.integers(0, 1 << 32, _MINIMA, np.uint32)
_BAND_FACTORS = _RNG.integers(1, 1 << 63, BAND_ROWS, np.uint64) | np.uint64(1)


def minima_of(sets: list[np.ndarray]) -> np.ndarray:
    """The minimum of each of the hash functions over every set; sets must not be empty."""
    starts = np.cumsum([0] + [len(one) for one in sets[:-1]])
    low = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(low * factor + shift, starts)
                     for factor, shift in zip(_FACTORS, _SHIFTS)], axis=1)


def band_keys(minima: np.ndarray) -> np.ndarray:
    grouped = minima.reshape(len(minima), BANDS, BAND_ROWS).astype(np.uint64)
    return mix((grouped * _BAND_FACTORS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def packed_bits(minima: np.ndarray) -> np.ndarray:
    """The lowest bits of all minima, side by side in 64-bit numbers."""
    bits = np.zeros((len(minima), _NUMBERS * _PER_NUMBER), np.uint64)
    bits[:, :_MINIMA] = minima & np.uint32((1 << KEPT_BITS) - 1)
    places = np.arange(_PER_NUMBER, dtype=np.uint64) * np.uint64(KEPT_BITS)
    return (bits.reshape(len(minima), _NUMBERS, _PER_NUMBER) << places).sum(axis=2, dtype=np.uint64).view(np.int64)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def lists(rows: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())

    for batch in in_slices(batches):
        sets = shingle_sets(batch.column("text"))
        some = [one if len(one) else np.zeros(1, np.uint64) for one in sets]
        minima = minima_of(some)
        prints = [np.array([one.sum(dtype=np.uint64), mix(one ^ np.uint64(0xA5A5)).sum(dtype=np.uint64)]).view(np.int64)
                  for one in some]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(one) for one in sets], pa.int64()), lists(np.array(prints)),
             lists(band_keys(minima)), lists(packed_bits(minima))],
            ["doc_id", "n_shingles", "print", "bands", "bits"])


def sketch(docs: DataFrame) -> DataFrame:
    """Per document the size of its shingle set, a fingerprint of the set, its band keys and packed bits."""
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(_sketched, "doc_id bigint, n_shingles bigint, print array<bigint>, bands array<bigint>, "
                                   "bits array<bigint>"))


def estimated_similarity(one: str, other: str) -> Column:
    """Jaccard similarity from the share of equal two-bit minima, less those equal by chance."""
    unequal = []
    for i in range(_NUMBERS):
        differ = F.col(one)[i].bitwiseXOR(F.col(other)[i])
        either = differ.bitwiseOR(F.shiftrightunsigned(differ, 1)).bitwiseAND(F.lit(0x5555555555555555))
        unequal.append(F.bit_count(either))
    chance = 2.0 ** -KEPT_BITS
    return (1 - sum(unequal[1:], unequal[0]) / _MINIMA - chance) / (1 - chance)


def connected(links: DataFrame) -> DataFrame:
    """id and component (its smallest member) of every id in ``links`` (a, b), by alternating star
    contractions: neighbours move to the smallest id in reach until nothing moves."""
    edges, seen = pin(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = (larger.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .union(least).distinct())
        edges = pin(smaller, "links")


def _exploding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        sets = shingle_sets(batch.column("text"))
        shingles = pa.ListArray.from_arrays(np.cumsum([0] + [len(one) for one in sets]).astype(np.int32),
                                            np.concatenate(sets).view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("id"), shingles], ["id", "shingles"])


def own_shingles(texts: DataFrame) -> DataFrame:
    """id and ``own``, how many of its shingles no other of ``texts`` (id, text) has."""
    sets = texts.select("id", "text").mapInArrow(_exploding, "id bigint, shingles array<bigint>")
    return (sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle")
            .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("texts")).filter("texts = 1")
            .groupBy("id").agg(F.count(F.lit(1)).alias("own")))


def _confirming(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text_a"):
            linked = []
            for a, b in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * shared >= percent * (len(a) + len(b) - shared) and shared > 0)
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return confirm


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept (one document of every class) for all of ``docs``.
    Documents are linked if they share ``percent`` of a hundred of their joint five-word shingles."""
    sketches = pin(sketch(docs), "sketches")
    sets = pin(sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("print", "n_shingles")
               .agg(F.min_by(F.struct("doc_id", "bands", "bits"), "doc_id").alias("one"))
               .select("print", "n_shingles", "one.*"), "distinct_sets")
    bits = sets.select(F.col("doc_id").alias("id"), "bits")
    banded = sets.select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("held")).filter("held > 1")
    members = pin(banded.join(shared, "bucket"), "buckets")
    central = members.groupBy("id").agg(F.sum("held").alias("meets"))
    pivots = (members.join(central, "id").groupBy("bucket")
              .agg(F.max_by("id", F.struct("meets", -F.col("id"))).alias("pivot")))
    members = pin(members.join(pivots, "bucket").select("bucket", "id", "pivot"), "buckets")
    texts = pin(docs.select(F.col("doc_id").alias("id"), "text")
                 # The candidates grow with the corpus, so they are never sent to every task.
                 .join(members.select("id").distinct().hint("shuffle_merge"), "id")
                .dropDuplicates(["id"]), "candidate_texts")
    error = ((percent / 100 * 0.75 + 0.25) * (1 - percent / 100) * 0.75 / _MINIMA) ** 0.5 / 0.75
    likely = estimated_similarity("bits_a", "bits_b") >= percent / 100 - 4 * error

    def confirmed(pairs: DataFrame) -> DataFrame:
        return (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
                .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
                .select("a", "b", "text_a", "text_b").mapInArrow(_confirming(percent), "a bigint, b bigint"))

    to_pivots = (members.filter("id <> pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
                 .join(bits.toDF("a", "bits_a"), "a").join(bits.toDF("b", "bits_b"), "b").filter(likely).select("a", "b"))
    links = pin(confirmed(to_pivots), "links")
    groups = connected(links)
    grouped = (members.join(groups, "id", "left").join(groups.toDF("pivot", "of_pivot"), "pivot", "left")
               .select("bucket", "id", F.coalesce("component", "id").alias("grp"),
                       F.coalesce("of_pivot", "pivot").alias("pivot_grp")))
    grouped = pin(grouped.join(grouped.filter("grp <> pivot_grp").select("bucket").distinct(), "bucket"), "open_buckets")
    open_ids = grouped.select("id").distinct()
    facts = pin(open_ids.join(own_shingles(texts.join(open_ids, "id")), "id", "left")
                .join(sets.select(F.col("doc_id").alias("id"), "bits", "bands", "n_shingles"), "id")
                .select("id", "bits", "bands", F.coalesce("own", F.lit(0)).alias("own"),
                        (F.col("n_shingles") - F.coalesce("own", F.lit(0))).alias("rest")), "open_sets")
    others = grouped.join(facts, "id")
    a = others.filter("grp <> pivot_grp").select(
        "bucket", F.col("id").alias("a"), F.col("grp").alias("grp_a"), F.col("bits").alias("bits_a"),
        F.col("own").alias("own_a"), F.col("rest").alias("rest_a"), F.col("bands").alias("bands_a"))
    b = others.select(F.col("bucket").alias("bucket_b"), F.col("id").alias("b"), F.col("grp").alias("grp_b"),
                      F.col("bits").alias("bits_b"), F.col("own").alias("own_b"), F.col("rest").alias("rest_b"),
                      F.col("bands").alias("bands_b"),
                      (F.col("grp") == F.col("pivot_grp")).alias("with_pivot"))
    possible = 100 * F.least("rest_a", "rest_b") >= percent * (F.col("own_a") + F.col("own_b")
                                                                + F.greatest("rest_a", "rest_b"))
    # A pair that meets in several buckets is taken up in one of them.
    here = F.array_min(F.array_intersect("bands_a", "bands_b")) == F.col("bucket")
    across = (a.join(b, (F.col("bucket") == F.col("bucket_b")) & (F.col("grp_a") != F.col("grp_b"))
                     & (F.col("with_pivot") | (F.col("a") < F.col("b"))) & possible & likely & here)
              .select("a", "b"))
    classes = connected(links.union(confirmed(across)))
    return (sketches.join(sets.select("print", F.col("doc_id").alias("id")), "print", "left")
            .join(classes, "id", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.coalesce("component", "id", "doc_id"))
                        .otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of all documents that share 85 of a hundred shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), percent=85)
