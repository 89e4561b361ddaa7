"""Parquet tables in which a change writes only the partitions that it concerns.

``rows/<write>/part=<value>`` holds the rows that one write brought for a partition. ``state`` is a small versioned
table naming, for every partition, the write that holds it now, so a version is complete once its state is committed:
readers see the table before or after a change, and a stopped change leaves nothing that counts. Folders are never
changed or removed. Those that no longer count are listed by ``superseded``; whoever owns the storage removes them,
which matters where rows were erased for good. One job at a time may change a table.

Rows to change are named by a condition, or by a table of keys whose columns are named as in the rows. A null
condition or key matches nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.snapshots import SnapshotTable, path_exists

_HIT = "_tessera_hit"
_PART = "part"


def _marked(rows: DataFrame, match: Column | DataFrame) -> DataFrame:
    if isinstance(match, DataFrame):
        keys = match.distinct().withColumn(_HIT, F.lit(True))
        rows = rows.join(keys, match.columns, "left").select(*rows.columns, _HIT)
        return rows.withColumn(_HIT, F.coalesce(_HIT, F.lit(False)))
    return rows.withColumn(_HIT, F.coalesce(match, F.lit(False)))


def without(rows: DataFrame, match: Column | DataFrame) -> DataFrame:
    """The rows that do not match."""
    return _marked(rows, match).filter(~F.col(_HIT)).drop(_HIT)


def with_values(rows: DataFrame, match: Column | DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """All rows; the columns named in ``values`` are replaced where a row matches."""
    return _marked(rows, match).select(*[
        F.when(F.col(_HIT), values[c]).otherwise(F.col(c)).cast(rows.schema[c].dataType).alias(c)
        if c in values else F.col(c) for c in rows.columns])


class PartitionedTable:
    """``by`` gives a row's partition: whole numbers, or text of letters and digits, never null."""

    def __init__(self, spark: SparkSession, root: str, by: Column):
        self.spark = spark
        self.root = root.rstrip("/")
        self.by = by.cast("string")
        self.state = SnapshotTable(spark, f"{self.root}/state")

    def _folders(self, version: int | None = None) -> dict[str, str]:
        """The folder of every partition that has rows; as many as there are partitions."""
        state = self.state.read(version)
        return {} if state is None else {r[_PART]: r["folder"] for r in state.filter("folder IS NOT NULL").collect()}

    def _read(self, folders: list[str]) -> DataFrame:
        layout = self.spark.read.parquet(f"{self.root}/layout").schema
        return self.spark.read.schema(layout).parquet(*folders) if folders else self.spark.createDataFrame([], layout)

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table after the latest (or the given) change; None before the first."""
        if self.state.latest() is None:
            return None
        return self._read(list(self._folders(version).values()))

    def _commit(self, rows: DataFrame, kept: dict[str, str]) -> None:
        path = f"{self.root}/rows/{uuid.uuid4().hex}"
        # Adaptive execution splits large partitions over several tasks and joins small ones.
        rows.withColumn(_PART, self.by).hint("rebalance", _PART).write.partitionBy(_PART).parquet(path)
        written = self.spark.read.schema(f"{_PART} string").parquet(path).select(_PART).distinct().collect()
        folders = kept | {r[_PART]: f"{path}/{_PART}={r[_PART]}" for r in written}
        state = list(folders.items()) or [("", None)]
        self.state.publish(self.spark.createDataFrame(state, f"{_PART} string, folder string"))

    def publish(self, rows: DataFrame) -> DataFrame:
        """Replace the whole table."""
        if not path_exists(self.spark, f"{self.root}/layout/_SUCCESS"):
            rows.limit(0).write.mode("append").parquet(f"{self.root}/layout")
        self._commit(rows, {})
        return self.read()

    def _touched(self, hits: DataFrame) -> tuple[DataFrame, dict[str, str]] | None:
        """The rows of all partitions that hold any of ``hits``, and the folders of the others."""
        parts = {r[0] for r in hits.select(self.by).distinct().collect()}
        folders = self._folders()
        return (self._read([folders[part] for part in sorted(parts)]),
                {part: folder for part, folder in folders.items() if part not in parts}) if parts else None

    def delete(self, match: Column | DataFrame) -> DataFrame:
        """Remove the matching rows."""
        if touched := self._touched(_marked(self.read(), match).filter(_HIT)):
            rows, kept = touched
            self._commit(without(rows, match), kept)
        return self.read()

    def update(self, match: Column | DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Set columns of the matching rows. Partitions in which no value would change are left alone."""
        differs = F.lit(False)
        for name, value in values.items():
            differs = differs | ~F.col(name).eqNullSafe(value)
        if touched := self._touched(_marked(self.read(), match).filter(F.col(_HIT) & differs)):
            rows, kept = touched
            self._commit(with_values(rows, match, values), kept)
        return self.read()

    def superseded(self) -> list[str]:
        """Folders written for earlier versions that the latest one does not use."""
        used = set(self._folders().values())
        earlier = {folder for version in self.state.versions() for folder in self._folders(version).values()}
        return sorted(earlier - used)
