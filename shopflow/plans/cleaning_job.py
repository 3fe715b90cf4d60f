"""The cleaning job: raw event log in, typed cleaned events and line counts
out, plus the JSON-lines export of the cleaned documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from shopflow.operators import cleaning
from shopflow.session import cut_lineage
from shopflow.sources import event_log
from shopflow.sources.sinks import write_table

COUNT_COLUMNS = ["total_records", "kept_records", "blank_records", "rejected_records"]


def clean_event_log(event_lines: DataFrame, events_path: str, counts_path: str) -> DataFrame:
    """Clean and type every kept line and write the events (replacing the
    previous output); write the total, kept, blank and rejected counts beside
    them. Returns the written events.

    The counts are observed while the events are written, so the log is read
    and parsed once.
    """
    spark = event_lines.sparkSession
    classified = event_log.classify_lines(event_lines)
    counts = Observation("line_counts")
    status = F.col("status")
    observed = classified.observe(
        counts,
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(status == event_log.KEPT).alias("kept_records"),
        F.count_if(status == event_log.BLANK).alias("blank_records"),
        F.count_if(status.isin(event_log.MALFORMED, event_log.NOT_OBJECT)).alias("rejected_records"),
    )
    docs = observed.where(status == event_log.KEPT).select("line_id", "doc", "line")
    written = write_table(cleaning.typed_events(cleaning.clean_documents(docs)), events_path)
    got = counts.get
    spark.createDataFrame([tuple(got[c] for c in COUNT_COLUMNS)], ", ".join(f"{c} bigint" for c in COUNT_COLUMNS)) \
        .write.mode("overwrite").parquet(counts_path)
    return written


def export_jsonl(event_lines: DataFrame, path: str) -> DataFrame:
    """Write each cleaned document as one UTF-8 JSON line (explicit nulls
    kept, non-ASCII unescaped), replacing the folder, and return ``line_id``
    with the document as read back from the files.

    Written lines carry only the document, as the warehouse load expects. They are
    led back to their source lines by the number of the file they are in, which
    is that of the stored partition it was written from, and by a digest. A document
    that is missing in the files is missing in the result.
    """
    # Cleaned once and checkpointed: both the write and the links read the checkpoint
    # instead of parsing the log again, and its partitions stay the same.
    docs = cut_lineage(cleaning.clean_documents(event_log.read_event_lines(event_lines, with_text=True)).select(
        "line_id", F.to_json("doc").alias("json")))
    docs.select("json").write.mode("overwrite").text(path)
    return written_documents(docs, path)


def written_documents(docs: DataFrame, path: str) -> DataFrame:
    """``line_id`` and ``json`` of the lines at ``path`` that ``docs``, a checkpointed
    table of both, was written to."""
    file_number = F.regexp_extract("_metadata.file_name", r"^part-([0-9]+)", 1).cast("int")
    lines = docs.sparkSession.read.text(path).select(file_number.alias("file"), F.md5("value").alias("digest"), F.col("value").alias("json"))
    links = docs.select(F.spark_partition_id().alias("file"), F.md5("json").alias("digest"), "line_id")
    # Equal documents of a file are told apart by counting them.
    place = F.row_number().over(Window.partitionBy("file", "digest").orderBy("digest"))
    numbered = lines.withColumn("place", place).join(links.withColumn("place", place), ["file", "digest", "place"])
    return numbered.select("line_id", "json")
