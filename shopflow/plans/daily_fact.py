"""The checkout fact stored by UTC day and refreshed for the days that changed.

Each refresh writes the rows of its days to a folder of its own and then appends
the days to a log. A day's rows are those of the last refresh in the log, so
readers see a refresh whole or not at all, and a day whose sales vanished has no
rows left. Rows of earlier refreshes stay in storage. One refresh runs at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce
from itertools import groupby
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.calendar import utc_date
from shopflow.plans import facts

DATE_COLUMN = "sale_date"
STORED_SCHEMA = (
    "date_key string, location_key string, product_key bigint, alloy_key string, diamond_key string, price double, "
    "amount bigint, currency string, exchange_rate_to_usd double, total_price double, refresh string, sale_date date"
)
LOG_SCHEMA = "sale_date date, refresh string, number bigint"
EPOCH = dt.date(1970, 1, 1)
DAY_SECONDS = 86400


def on_dates(dates: Iterable[dt.date | None]) -> Column:
    """Events of these UTC dates, None standing for events without a time.
    Neighbouring dates form one range of ``time_stamp``, which reaches the scan."""
    dates = set(dates)
    days = sorted((date - EPOCH).days for date in dates if date is not None)
    runs = [[day for _, day in run] for _, run in groupby(enumerate(days), lambda at: at[1] - at[0])]
    ranges = [F.col("time_stamp").between(run[0] * DAY_SECONDS, (run[-1] + 1) * DAY_SECONDS - 1) for run in runs]
    return reduce(or_, ranges, F.col("time_stamp").isNull() if None in dates else F.lit(False))


def _log(spark: SparkSession, path: str) -> DataFrame:
    spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").parquet(f"{path}/refreshes")
    return spark.read.schema(LOG_SCHEMA).parquet(f"{path}/refreshes")


def stored_checkout_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact: of each date, the rows of its last refresh."""
    last = _log(spark, path).groupBy(DATE_COLUMN).agg(F.max_by("refresh", "number").alias("refresh"))
    # At most one refresh for each day; naming them lets the scan skip the folders of all others.
    live = [row.refresh for row in last.select("refresh").distinct().collect()]
    rows = spark.read.schema(STORED_SCHEMA).parquet(f"{path}/rows").where(F.col("refresh").isin(live))
    current = (rows["refresh"] == last["refresh"]) & rows[DATE_COLUMN].eqNullSafe(last[DATE_COLUMN])
    return rows.join(last, current, "left_semi").select(*facts.FACT_CHECKOUT_COLUMNS)


def refresh_checkout_fact(summary: DataFrame, rates: DataFrame, path: str,
                          dates: Iterable[dt.date | None] | None = None) -> DataFrame:
    """Replaces the stored rows of ``dates`` by those of the current events and
    returns the stored fact. None among the dates stands for events without a
    time. Without dates, and the first time, every date is rebuilt."""
    spark = summary.sparkSession
    log = _log(spark, path)
    number = log.agg(F.coalesce(F.max("number"), F.lit(0)) + 1).first()[0]
    if dates is None or number == 1:
        days = summary.select(utc_date("time_stamp").alias(DATE_COLUMN)).union(log.select(DATE_COLUMN)).distinct()
    else:
        dates = set(dates)
        days = spark.createDataFrame([(date,) for date in dates], f"{DATE_COLUMN} date")
        summary = summary.where(on_dates(dates))
    refresh = str(uuid4())
    rows = facts.publish_checkout_fact(facts.checkout_sales(summary, rates), carry=[DATE_COLUMN])
    rows.hint("rebalance", DATE_COLUMN).write.partitionBy(DATE_COLUMN).parquet(f"{path}/rows/refresh={refresh}")
    # The log gains one file, moved into place at once: this makes the refresh visible.
    days.select(DATE_COLUMN, F.lit(refresh).alias("refresh"), F.lit(number).cast("bigint").alias("number")) \
        .coalesce(1).write.mode("append").parquet(f"{path}/refreshes")
    return stored_checkout_fact(spark, path)
