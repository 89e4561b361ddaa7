"""The puzzle history dimension maintained as catalogue change batches stream in.

Change files arrive in batch order; every ``batch_no`` arrives complete. Each micro-batch
applies the batches it holds, in order, as Type 2 loads at their effective dates (the
same rules as the batch job in ``tessera.plans.warehouse``), publishing the dimension
after each one. The dimension notes the last batch that it covers, so a batch seen
again after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.plans import warehouse as wh
from tessera.streaming.orders import MAX_FILE_AGE
from tessera.sources.histories import HistoryTable

CHANGE_FILE_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("batch_no", T.IntegerType()),
    T.StructField("effective_date", T.DateType()), T.StructField("pro_code", T.StringType()),
    T.StructField("man_code", T.StringType()), T.StructField("new_theme", T.StringType()),
    T.StructField("new_name", T.StringType()), T.StructField("changed_at", T.TimestampNTZType())])


def product_history_stream(spark: SparkSession, products: DataFrame, source_dir: str, table: HistoryTable,
                           checkpoint: str, files_per_trigger: int = 1) -> StreamingQuery:
    if table.latest() is None:
        table.publish(wh.first_puzzle_load(products), None, 0)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            apply_batches(batch)
        finally:
            batch.unpersist()

    def apply_batches(batch: DataFrame) -> None:
        # One row per change batch in this micro-batch: the run parameters of its loads.
        for batch_no, effective in wh.change_batches(batch):
            if batch_no <= table.through():
                continue
            changes = wh.net_changes(batch.filter(F.col("batch_no") == batch_no), with_counts=False)
            table.publish(*wh.next_puzzle_load(table.read_current(), changes, effective), batch_no)

    stream = (spark.readStream.schema(CHANGE_FILE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
              .option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE).parquet(source_dir))
    return (stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
