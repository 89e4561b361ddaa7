"""Versioned parquet tables: publish a new state without ever exposing a partial one.

A table is a folder of complete versions ``v=000001``, ``v=000002``, ...  A version is
written into its own new folder and only counts once Spark's commit marker
(``_SUCCESS``) exists, so readers see the old or the new state, never a partial one, and
a job may safely read the table it is about to replace. A failed publish leaves the
previous version readable; retrying the same version number overwrites only the
unfinished folder. The version number doubles as a load counter, which lets a
multi-load job resume after its last published load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version_path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:06d}"

    def versions(self) -> list[int]:
        """Complete versions, oldest first."""
        fs, jroot = _fs(self.spark, self.root)
        if not fs.exists(jroot):
            return []
        done = []
        for status in fs.listStatus(jroot):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX):
                marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    done.append(int(name[len(_PREFIX):]))
        return sorted(done)

    def latest(self) -> int | None:
        found = self.versions()
        return found[-1] if found else None

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self._version_path(version))

    def publish(self, df: DataFrame, version: int | None = None,
                cluster_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next (or the given) version and return it read back.

        Rows are hash-clustered on ``cluster_by`` (default: the first column) so that the
        file count follows the data size, not the number of plan branches that produced
        it; adaptive execution merges small partitions. Reading back cuts the lineage,
        so a chain of loads never re-runs earlier ones.
        """
        if version is None:
            version = (self.latest() or 0) + 1
        path = self._version_path(version)
        df.repartition(*(cluster_by or df.columns[:1])).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


def write_split(df: DataFrame, path: str, flag_col: str, when_true: str, when_false: str) -> dict[str, DataFrame]:
    """Write ``df`` once as two folders, ``status=<when_true>`` and ``status=<when_false>``,
    by the boolean ``flag_col`` (null counts as false); return both read back. A branch
    without rows reads back as an empty frame with the same columns."""
    spark = df.sparkSession
    from pyspark.sql import functions as F
    status = F.when(F.coalesce(F.col(flag_col), F.lit(False)), when_true).otherwise(when_false)
    df.withColumn("status", status).write.partitionBy("status").parquet(path)
    out = {}
    for name in (when_true, when_false):
        part = f"{path}/status={name}"
        out[name] = (spark.read.parquet(part) if path_exists(spark, part)
                     else spark.createDataFrame([], df.schema))
    return out
