"""Type 2 dimensions stored so that a load writes what it changed.

``current`` holds the current version of every member and is replaced by each load. ``closed`` holds, per load, the
versions that the load closed; they never change again, so they are written once and only ever added to. The state
after a load is its current versions with the closed versions of all loads up to it.

A load counts once its current versions are committed. They are written last, so a load that was stopped before
leaves the previous state, and its repetition replaces the closed versions that it had written. Each load also
notes the last source batch that it covers. One job at a time may load a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.snapshots import SnapshotTable

_THROUGH = "loaded_through"


class HistoryTable:
    def __init__(self, spark: SparkSession, root: str):
        self.current = SnapshotTable(spark, f"{root.rstrip('/')}/current")
        self.closed = SnapshotTable(spark, f"{root.rstrip('/')}/closed")

    def versions(self) -> list[int]:
        """Complete loads, oldest first."""
        return self.current.versions()

    def latest(self) -> int | None:
        return self.current.latest()

    def through(self) -> int | None:
        """The last source batch that the table covers, or None before the first load."""
        latest = self.current.read()
        return None if latest is None else latest.select(_THROUGH).first()[0]

    def read_current(self) -> DataFrame | None:
        """The current version of every member, the unknown one included."""
        latest = self.current.read()
        return None if latest is None else latest.drop(_THROUGH)

    def read(self, version: int | None = None) -> DataFrame | None:
        """The whole history after the latest (or the given) load."""
        version = self.latest() if version is None else version
        if version is None:
            return None
        rows = self.current.read(version).drop(_THROUGH)
        for load in self.closed.versions():
            if load <= version:
                rows = rows.unionByName(self.closed.read(load))
        return rows

    def publish(self, current: DataFrame, closed: DataFrame | None, through: int) -> None:
        """Add one load: all current versions, and the versions that it closed."""
        version = (self.latest() or 0) + 1
        self.closed.publish(current.limit(0) if closed is None else closed, version)
        self.current.publish(current.withColumn(_THROUGH, F.lit(through)), version)
