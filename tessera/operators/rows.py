"""Row-level building blocks: routing, first rows, ordered concatenation, de-duplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, cond: Column) -> tuple[DataFrame, DataFrame]:
    """Split rows by ``cond``; a null condition goes to the false branch, so every row
    takes exactly one branch."""
    flag = F.coalesce(cond, F.lit(False))
    return df.filter(flag), df.filter(~flag)


def first_row(df: DataFrame, keys: Sequence[str], cols: Sequence[str], order_by: Sequence[str],
              aggs: Mapping[str, Column] | None = None) -> DataFrame:
    """Per group of ``keys``: the values of ``cols`` from the row that sorts first by
    ``order_by`` (nulls included), plus any named aggregates ``aggs``.

    ``min_by`` is a hash aggregate with a map-side partial step, so a hot group is
    combined before the shuffle and never gathered whole into one task."""
    pick = F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order_by]))
    named = [agg.alias(name) for name, agg in (aggs or {}).items()]
    return (df.groupBy(*keys).agg(pick.alias("_first"), *named)
              .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in cols], *(aggs or {}).keys()))


def ordered_concat(value: str, order_by: Sequence[str], sep: str = ",") -> Column:
    """Aggregate: non-null ``value`` as text joined by ``sep`` in ``order_by`` order,
    repeats kept; null when the group has no non-null value."""
    order = ", ".join(order_by)
    return F.expr(f"listagg(CAST({value} AS STRING), '{sep}') WITHIN GROUP (ORDER BY {order})")


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the preferred row per key (smallest ``order_by``), as a partial aggregate."""
    others = [c for c in df.columns if c not in keys]
    return first_row(df, keys, others, order_by).select(*df.columns)


def chunked_ordered_concat(df: DataFrame, keys: Sequence[str], value: str, order_by: Sequence[str],
                           out_col: str, chunk_width: int = 4096, sep: str = ",",
                           count_col: str | None = None) -> DataFrame:
    """Per group of ``keys``: non-null ``value`` as text joined by ``sep`` in
    ``order_by`` order (repeats kept; null when there is none), and with ``count_col``
    the number of rows of the group.

    The first order column must be numeric. Rows are first concatenated per (group,
    range of ``chunk_width`` values of that column), which splits a very large group
    over many tasks; the partial strings are then joined in range order, so the last
    step only glues finished pieces instead of sorting every row of the group."""
    first = order_by[0]
    chunk = F.floor(F.col(first) / F.lit(chunk_width)).alias("_chunk")
    partial = df.groupBy(*keys, chunk).agg(ordered_concat(value, order_by, sep).alias("_part"),
                                           F.count(F.lit(1)).alias("_rows"))
    totals = [F.sum("_rows").alias(count_col)] if count_col else []
    out = partial.groupBy(*keys).agg(*totals, ordered_concat("_part", ["_chunk"], sep).alias(out_col))
    return out.select(*keys, *([count_col] if count_col else []), out_col)


def one_row_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` without exact repeats. Rows that share a key but differ fail the job: either could be right."""
    others = [c for c in rows.columns if c not in keys]
    if not others:
        return rows.distinct()
    row = F.struct(*others)
    ends = rows.groupBy(*keys).agg(F.min(row).alias("_low"), F.max(row).alias("_high"))
    conflict = F.raise_error(F.concat(F.lit("different rows for one key: "), F.to_json(F.struct(*keys))))
    checked = ends.withColumn("_row", F.when(F.col("_low").eqNullSafe(F.col("_high")), F.col("_low")).otherwise(conflict))
    return checked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*rows.columns)
