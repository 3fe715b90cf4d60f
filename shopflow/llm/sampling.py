"""Bounded samples of rows for fitting models, and the digits of an id that
set rows aside for testing them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept for testing: one in five, by a checksum of its
    id's digits. NULL ids are."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % FOLDS == 0, F.lit(True))


def bounded_sample(rows: DataFrame, id_col: str, at_most: int, by: str | None = None) -> DataFrame:
    """About ``at_most`` rows, for each value of ``by`` if given, or all where
    there are fewer. The choice depends on a hash of the id alone, so it stays
    the same when the job runs again. Only the counts go to the driver."""
    groups = rows.groupBy(by).count() if by else rows.agg(F.count("*").alias("count"))
    share = F.lit(0.0)
    for row in groups.collect():
        matches = F.col(by).eqNullSafe(row[by]) if by else F.lit(True)
        share = F.when(matches, F.lit(min(1.0, at_most / max(1, row["count"])))).otherwise(share)
    place = (F.xxhash64(F.lit("sample"), id_col) / F.lit(2.0**64)) + 0.5
    return rows.where(place <= share)
