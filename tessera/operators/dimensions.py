"""Dimension maintenance: unknown member, get-or-create members, Type 1 and Type 2
changes, and point-in-time lookups.

Every function takes the current dimension as a DataFrame and returns its next state;
publishing that state is the caller's job (see ``tessera.sources.snapshots``). Ids are
stable: existing members keep theirs, and new members continue after the highest id
in the order of their natural key, numbered by ``tessera.operators.keys``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators.keys import assign_keys, with_dense_index, next_key
from tessera.operators.rows import one_row_per_key
from tessera.session import pin

OPEN_START = dt.date(1900, 1, 1)
OPEN_END = dt.date(2199, 12, 31)
UNKNOWN_ID = 0


def _lit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def typed_row(spark: SparkSession, schema: StructType, values: Mapping[str, object]) -> DataFrame:
    """One row in ``schema`` layout; columns missing from ``values`` are null."""
    return spark.range(1).select(*[
        _lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def empty_like(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def with_unknown_member(dim: DataFrame, values: Mapping[str, object], id_col: str = "id") -> DataFrame:
    """The dimension with exactly one unknown member (id 0), however often it is added."""
    member = typed_row(dim.sparkSession, dim.schema, {id_col: UNKNOWN_ID, **values})
    return dim.filter(F.col(id_col) != UNKNOWN_ID).unionByName(member)


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def add_new_members(dim: DataFrame, rows: DataFrame, key_cols: Sequence[str],
                    values: Mapping[str, object] | None = None, order_by: Sequence[str] | None = None,
                    id_col: str = "id") -> DataFrame:
    """Get-or-create: one new member per key combination of ``rows`` absent from ``dim``
    (null-safe), with ids after the highest existing id in ``order_by`` order (default:
    the key). Other columns come from ``rows`` when present there, then from
    ``values``; the rest stay null. Existing members are untouched."""
    values = dict(values or {})
    carried = [c for c in rows.columns if c in dim.columns and c not in key_cols and c not in values]
    candidates = rows.select(*key_cols, *carried).dropDuplicates(list(key_cols))
    known = dim.select(*key_cols)
    fresh = candidates.join(known, _null_safe_on(candidates, known, key_cols), "left_anti")
    numbered = assign_keys(fresh, list(order_by or key_cols), after=dim, id_col=id_col)
    shaped = numbered.select(*[
        (F.col(f.name) if f.name in numbered.columns else _lit(values.get(f.name))).cast(f.dataType).alias(f.name)
        for f in dim.schema.fields])
    return dim.unionByName(shaped)


def scd1_merge(dim: DataFrame, source: DataFrame, key_cols: Sequence[str], attr_cols: Sequence[str],
               stamp_col: str | None = "lastupdate", load_day: Column | dt.date | None = None,
               id_col: str = "id") -> DataFrame:
    """Type 1: members present in ``source`` take its attribute values in place and keep
    their ids; unseen keys become members with the next ids in key order; nothing is
    deleted; the unknown member is carried over untouched."""
    day = _lit(load_day) if load_day is not None else F.current_date()
    special = dim.filter(F.col(id_col) == UNKNOWN_ID)
    members = dim.filter(F.col(id_col) != UNKNOWN_ID)
    source = one_row_per_key(source.select(*key_cols, *attr_cols), key_cols)
    src = source.select(*key_cols, *[F.col(c).alias(f"_s_{c}") for c in attr_cols], F.lit(True).alias("_s_hit"))
    joined = members.join(src, list(key_cols), "left")
    hit = F.col("_s_hit").isNotNull()
    updated = joined.select(*[
        (F.when(hit, F.col(f"_s_{f.name}")).otherwise(F.col(f.name)) if f.name in attr_cols
         else F.when(hit, day).otherwise(F.col(f.name)) if f.name == stamp_col
         else F.col(f.name)).cast(f.dataType).alias(f.name)
        for f in dim.schema.fields])
    values = {stamp_col: day} if stamp_col else {}
    grown = add_new_members(updated, source.select(*key_cols, *attr_cols), key_cols, values, id_col=id_col)
    return grown.unionByName(special)


@dataclass(frozen=True)
class Scd2Spec:
    """Layout of a Type 2 dimension: natural key, tracked columns (a change makes a new
    version) and carried columns (copied into new versions, never compared)."""

    key: tuple[str, ...]
    tracked: tuple[str, ...]
    carried: tuple[str, ...] = ()
    id_col: str = "id"
    start_col: str = "start_date"
    end_col: str = "end_date"
    version_col: str = "version"
    current_col: str = "current"
    stamp_col: str = "lastupdate"


def scd2_load(current: DataFrame, source: DataFrame, spec: Scd2Spec, effective: dt.date | Column,
              load_day: dt.date | Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Type 2 load of ``source`` at ``effective`` date d into the ``current`` versions of all members.

    * unseen key: version 1 over [1900-01-01, 2199-12-31), current 'Y'
    * tracked columns equal (null equals null), or key absent from the source: untouched
    * a tracked column differs: the current row is closed (end d, 'N') and a new row
      gets version + 1 over [d, 2199-12-31), 'Y'; when d equals the current row's start
      the row is corrected in place instead; a d before that start fails the job
    Exact repeats in the source collapse; conflicting rows for one key fail the job.
    New rows take ids after the highest id, in natural-key order; the highest id always belongs to a current
    version. The unknown member is never touched.

    Returns the current versions after the load and the versions that it closed."""
    s = spec
    day = _lit(load_day) if load_day is not None else F.current_date()
    d = _lit(effective).cast("date")
    attrs = list(s.tracked) + list(s.carried)
    unknown, members = current.filter(F.col(s.id_col) == UNKNOWN_ID), current.filter(F.col(s.id_col) != UNKNOWN_ID)
    # Partitioned once by the natural key: collapsing exact repeats, counting rows per key
    # and the join below all reuse that one shuffle.
    per_key = F.count(F.lit(1)).over(Window.partitionBy(*s.key))
    src = (source.select(*s.key, *attrs).repartition(*s.key).dropDuplicates()
           .select(*s.key, *[F.col(c).alias(f"_s_{c}") for c in attrs], F.lit(True).alias("_s_hit"),
                   per_key.alias("_s_rows")))
    joined = members.join(src, list(s.key), "full_outer")
    same = F.lit(True)
    for c in s.tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    in_dim, in_src = F.col(s.id_col).isNotNull(), F.col("_s_hit").isNotNull()
    kind = (F.when(F.col("_s_rows") > 1,
                   F.raise_error(F.lit("conflicting source rows for one natural key")).cast("string"))
            .when(~in_dim, "new")
            .when(~in_src | same, "keep")
            .when(d == F.col(s.start_col), "correct")
            .when(d > F.col(s.start_col), "change")
            .otherwise(F.raise_error(F.lit("effective date precedes the current version")).cast("string")))
    # Pinned once: the count and numbering of new rows and the final union all read it.
    classified = pin(joined.withColumn("_kind", kind), "scd2")

    def shaped(df: DataFrame, overrides: Mapping[str, Column]) -> DataFrame:
        return df.select(*[(overrides.get(f.name, F.col(f.name))).cast(f.dataType).alias(f.name)
                           for f in current.schema.fields])

    from_source = {c: F.col(f"_s_{c}") for c in attrs}
    kept = shaped(classified.filter(F.col("_kind") == "keep"), {})
    corrected = shaped(classified.filter(F.col("_kind") == "correct"), {**from_source, s.stamp_col: day})
    closed = shaped(classified.filter(F.col("_kind") == "change"),
                    {s.end_col: d, s.current_col: F.lit("N"), s.stamp_col: day})
    fresh = classified.filter(F.col("_kind").isin("new", "change")).select(
        *s.key, *[F.col(f"_s_{c}").alias(c) for c in attrs],
        F.when(F.col("_kind") == "new", F.lit(OPEN_START)).otherwise(d).alias(s.start_col),
        F.when(F.col("_kind") == "new", F.lit(1)).otherwise(F.col(s.version_col) + 1).alias(s.version_col))
    numbered = with_dense_index(fresh, list(s.key), index_col=s.id_col, start=next_key(current, s.id_col))
    added = shaped(numbered, {s.end_col: F.lit(OPEN_END), s.current_col: F.lit("Y"), s.stamp_col: day})
    return unknown.unionByName(kept).unionByName(corrected).unionByName(added), closed


def scd2_merge(dim: DataFrame, source: DataFrame, spec: Scd2Spec, effective: dt.date | Column,
               load_day: dt.date | Column | None = None) -> DataFrame:
    """``scd2_load`` into a whole history ``dim``; versions closed before are carried over untouched."""
    is_current = (F.col(spec.id_col) == UNKNOWN_ID) | (F.col(spec.current_col) == "Y")
    current, closed = scd2_load(dim.filter(is_current), source, spec, effective, load_day)
    return dim.filter(~is_current).unionByName(current).unionByName(closed)


def as_of_lookup(facts: DataFrame, dim: DataFrame, keys: Sequence[tuple[str | Column, str]],
                 on_date: str | Column, out_col: str, id_col: str = "id", start_col: str = "start_date",
                 end_col: str = "end_date", default: int = UNKNOWN_ID) -> DataFrame:
    """Add ``out_col`` = id of the version of each fact's member valid on ``on_date``
    (start <= date < end), or ``default`` when none is. An equi-join on the natural key
    with a residual interval condition. The versions of a partition are held in memory and
    the facts stream past them unsorted, so a member with very many facts needs no more memory."""
    versions = dim.filter(F.col(id_col) != UNKNOWN_ID).select(
        F.col(id_col).alias(out_col), *[F.col(dk).alias(f"_v_{i}") for i, (_, dk) in enumerate(keys)],
        F.col(start_col).alias("_v_start"), F.col(end_col).alias("_v_end"))
    day = F.col(on_date) if isinstance(on_date, str) else on_date
    cond = (versions["_v_start"] <= day) & (day < versions["_v_end"])
    for i, (fk, _) in enumerate(keys):
        cond = cond & ((F.col(fk) if isinstance(fk, str) else fk) == versions[f"_v_{i}"])
    joined = facts.join(versions.hint("shuffle_hash"), cond, "left")
    return joined.select(*facts.columns, F.coalesce(F.col(out_col), F.lit(default)).cast("bigint").alias(out_col))
