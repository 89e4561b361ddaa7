"""Dense, ordered surrogate keys without a single-partition exchange.

``row_number()`` over an unpartitioned window sends every row through one task. Here
rows are range-partitioned on the order columns and sorted inside each partition;
``monotonically_increasing_id`` then encodes (partition index, position in partition).
Those positions are written once to a table in the shared checkpoint folder (range
bounds are sampled, so they must not be recomputed), which also cuts the lineage; one
count per partition (a table with as many rows as partitions, so its size is bounded)
gives each partition its offset, and ``offset + position`` is the global row number.
The order columns must form a total order for the numbering to be independent of how
the input is split.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

_LOCAL_BITS = 33


def _as_cols(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def with_dense_index(df: DataFrame, order_by: Sequence[str | Column], index_col: str = "seq",
                     start: int = 1) -> DataFrame:
    """Add ``index_col`` = start, start+1, ... following ``order_by`` (a total order). The rows are
    written once, with their positions."""
    order = _as_cols(order_by)
    spark = df.sparkSession
    pinned = f"{checkpoint_root(spark)}/tessera-keys/{uuid.uuid4().hex}"
    (df.repartitionByRange(*order)
       .sortWithinPartitions(*order)
       .withColumn("_tessera_mid", F.monotonically_increasing_id())
       .write.parquet(pinned))
    tagged = spark.read.parquet(pinned)
    tagged = tagged.select(
        "*",
        F.shiftright("_tessera_mid", _LOCAL_BITS).alias("_tessera_part"),
        F.col("_tessera_mid").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_tessera_pos"),
    ).drop("_tessera_mid")
    # One row per partition: small by construction, so broadcasting it is safe.
    offsets = (tagged.groupBy("_tessera_part").agg(F.count(F.lit(1)).alias("_tessera_n"))
               .select("_tessera_part",
                       F.coalesce(F.sum("_tessera_n").over(
                           Window.orderBy("_tessera_part").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("_tessera_offset")))
    return (tagged.join(F.broadcast(offsets), "_tessera_part")
                  .withColumn(index_col, (F.col("_tessera_offset") + F.col("_tessera_pos") + F.lit(start))
                              .cast("bigint"))
                  .drop("_tessera_part", "_tessera_pos", "_tessera_offset"))


def next_key(dim: DataFrame | None, id_col: str = "id") -> int:
    """Highest existing id plus one (1 for an empty or missing table)."""
    if dim is None:
        return 1
    top = dim.agg(F.max(id_col)).first()[0]
    return 1 if top is None else int(top) + 1


def assign_keys(rows: DataFrame, order_by: Sequence[str | Column], after: DataFrame | None = None,
                id_col: str = "id") -> DataFrame:
    """Give ``rows`` ids continuing after the highest id of ``after``, in ``order_by`` order."""
    return with_dense_index(rows, order_by, index_col=id_col, start=next_key(after, id_col))
