"""Cleaning the raw event log continuously as new log files arrive.

Each micro-batch of raw lines is parsed, cleaned and typed exactly as the
batch cleaning job does, then written to the events table in a folder of its
own batch id, replacing whatever an interrupted earlier attempt of that batch
left; its kept, blank and rejected counts go to a counts table the same way.
Together with the checkpointed source offsets this makes every batch
idempotent: after a stop and restart no line is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import cleaning
from shopflow.sources import event_log
from shopflow.sources.tables import SCHEMAS


def run_clean_event_log(spark: SparkSession, lines_dir: str, events_path: str, counts_path: str,
                        checkpoint: str, lines_glob: str = "event_lines*.parquet",
                        files_per_batch: int | None = None) -> DataFrame:
    """Process every raw-log file available under ``lines_dir`` (resuming
    from ``checkpoint``) and return all cleaned events written so far."""
    reader = spark.readStream.schema(SCHEMAS["event_lines"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(f"{lines_dir}/{lines_glob}")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = event_log.classify_lines(batch).persist()
        status = F.col("status")
        counts = classified.agg(
            F.count_if(status == event_log.KEPT).alias("kept_records"),
            F.count_if(status == event_log.BLANK).alias("blank_records"),
            F.count_if(status.isin(event_log.MALFORMED, event_log.NOT_OBJECT)).alias("rejected_records"),
        ).withColumn("batch_id", F.lit(batch_id))
        counts.write.mode("overwrite").parquet(f"{counts_path}/batch_id={batch_id}")
        docs = classified.where(status == event_log.KEPT).select("line_id", "doc", "line")
        cleaned = cleaning.typed_events(cleaning.clean_documents(docs))
        cleaned.write.mode("overwrite").parquet(f"{events_path}/batch_id={batch_id}")
        classified.unpersist()

    query = (lines.writeStream
             .option("checkpointLocation", checkpoint)
             .foreachBatch(write_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return spark.read.parquet(events_path).drop("batch_id")
