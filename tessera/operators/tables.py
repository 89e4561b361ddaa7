"""Table rules that files do not enforce: keys, NOT NULL, widths, foreign keys and
column defaults, checked or applied as ordinary Spark jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from tessera.operators.rows import one_row_per_key


@dataclass(frozen=True)
class TableSpec:
    """Declared rules of a table: key columns, columns that may be null, text widths
    (checked after removing trailing blanks) and column defaults."""

    name: str
    key: tuple[str, ...]
    nullable: frozenset[str] = frozenset()
    widths: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)


def rule_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per (table_name, rule, column_name) with violations > 0, for the rules
    'duplicate_key' (rows minus distinct key values), 'not_null' and 'too_wide'.
    All counts come from a single aggregation pass over the table."""
    stats: list[tuple[str, str, Column]] = [
        ("duplicate_key", ",".join(spec.key),
         F.count(F.lit(1)) - F.countDistinct(F.struct(*[F.col(k) for k in spec.key]))),
    ]
    for c in df.columns:
        if c not in spec.nullable:
            stats.append(("not_null", c, F.count_if(F.col(c).isNull())))
    for c, width in spec.widths.items():
        stats.append(("too_wide", c, F.count_if(F.length(F.rtrim(F.col(c))) > width)))
    one_row = df.agg(*[agg.cast("bigint").alias(f"_v{i}") for i, (_, _, agg) in enumerate(stats)])
    cells = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                               F.col(f"_v{i}").alias("violations")) for i, (rule, col, _) in enumerate(stats)])
    return (one_row.select(F.explode(cells).alias("c"))
            .select(F.lit(spec.name).alias("table_name"), "c.rule", "c.column_name", "c.violations")
            .filter(F.col("violations") > 0))


def orphan_count(relation: str, child: DataFrame, parent: DataFrame,
                 pairs: Sequence[tuple[str, str]], trim: bool = False,
                 distinct_by: Sequence[str] | None = None) -> DataFrame:
    """One row (relation, orphans): child rows whose key columns are all non-null and
    match no parent row. ``trim`` compares text after removing trailing blanks;
    ``distinct_by`` counts each element of a table with repeated rows once."""
    def norm(c: str) -> Column:
        return F.rtrim(F.col(c)) if trim else F.col(c)

    rows = child
    for c, _ in pairs:
        rows = rows.filter(F.col(c).isNotNull())
    if distinct_by:
        rows = rows.dropDuplicates(list(distinct_by))
    keyed = rows.select(*[norm(c).alias(f"_k{i}") for i, (c, _) in enumerate(pairs)])
    keys = parent.select(*[norm(p).alias(f"_p{i}") for i, (_, p) in enumerate(pairs)])
    cond = None
    for i in range(len(pairs)):
        c = keyed[f"_k{i}"] == keys[f"_p{i}"]
        cond = c if cond is None else cond & c
    return (keyed.join(keys, cond, "left_anti")
            .agg(F.count(F.lit(1)).alias("orphans"))
            .select(F.lit(relation).alias("relation"), "orphans"))


def insert_with_defaults(rows: DataFrame, layout: StructType, defaults: Mapping[str, object]
                         ) -> tuple[DataFrame, DataFrame]:
    """Shape partial rows into ``layout``: given columns are cast to their declared
    types (text to decimal with ``try_cast``), omitted columns take ``defaults`` or null,
    and an explicit null stays null. Returns (rows to insert, rejected rows with
    ``err_field``): a value that does not convert rejects its row instead of failing the
    load."""
    given = [f for f in layout.fields if f.name in rows.columns]
    casts = {f.name: F.col(f.name).try_cast(f.dataType) if isinstance(f.dataType, DecimalType)
             else F.col(f.name).cast(f.dataType) for f in given}
    bad = None
    for f in given:
        if isinstance(f.dataType, DecimalType):
            failed = F.col(f.name).isNotNull() & casts[f.name].isNull()
            bad = F.when(failed, F.lit(f.name)) if bad is None else bad.when(failed, F.lit(f.name))
    checked = rows.withColumn("err_field", bad if bad is not None else F.lit(None).cast("string"))
    ok = checked.filter(F.col("err_field").isNull()).select(*[
        (casts[f.name] if f.name in casts else F.lit(defaults.get(f.name)).cast(f.dataType)).alias(f.name)
        for f in layout.fields])
    rejected = checked.filter(F.col("err_field").isNotNull())
    return ok, rejected


def update_by_key(target: DataFrame, rows: DataFrame, keys: Sequence[str], set_cols: Sequence[str]
                  ) -> tuple[DataFrame, DataFrame]:
    """Overwrite ``set_cols`` of the target rows whose key appears in ``rows``; never
    insert. Returns (next state of the target, keys of ``rows`` that match no target
    row), so a missing key can be reported as an error instead of passing silently."""
    rows = one_row_per_key(rows.select(*keys, *set_cols), keys)
    src = rows.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in set_cols], F.lit(True).alias("_u_hit"))
    joined = target.join(src, list(keys), "left")
    hit = F.col("_u_hit").isNotNull()
    updated = joined.select(*[
        F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c)
        if c in set_cols else F.col(c) for c in target.columns])
    missing = rows.select(*keys).join(target.select(*keys), list(keys), "left_anti")
    return updated, missing
