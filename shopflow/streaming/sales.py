"""Revenue by visitor country, kept up to date as checkout events stream in.

Checkout cart lines with at least one option are reduced to their sale grain
(time_stamp, ip, product_id, parsed price, amount, currency), exactly as the
batch checkout fact does. ``dropDuplicates`` on the grain keeps one state entry
per sale in the checkpoint, so a repeated event, however late, never adds
revenue twice; a streaming aggregate then keeps exact revenue per IP.
Every micro-batch writes the country report from those per-IP totals and the
location dimension, replacing the previous report. Progress and both states
live in the checkpoint, so a stopped query resumes without losing or
recounting an event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.keys import surrogate_key
from shopflow.functions.money import dollars, sum_money
from shopflow.functions.prices import parse_price
from shopflow.operators.currency import exact_total
from shopflow.plans import dimensions, reports
from shopflow.plans.facts import CHECKOUT
from shopflow.sources.tables import SCHEMAS

GRAIN = ["time_stamp", "ip", "product_id", "price", "amount", "currency"]


def sale_grains(events: DataFrame) -> DataFrame:
    """Distinct-able sale grains of checkout lines that carry options."""
    lines = events.where(F.col("collection") == CHECKOUT).select(
        "time_stamp", "ip", F.explode("cart_products").alias("line"))
    with_options = lines.where(F.array_size(F.col("line.option")) > 0)
    return with_options.select(
        "time_stamp", "ip",
        F.col("line.product_id").alias("product_id"),
        parse_price(F.col("line.price")).alias("price"),
        F.col("line.amount").alias("amount"),
        F.col("line.currency").alias("currency"),
    )


def revenue_per_ip(events: DataFrame, currency_exchange: DataFrame) -> DataFrame:
    """Streaming per-IP revenue and priced-sale count over distinct grains.

    Rates are a small static table joined to the stream (stream-static join).
    """
    grains = sale_grains(events).dropDuplicates(GRAIN)
    rates = currency_exchange.select(
        F.col("currency_code"), F.col("exchange_rate_to_usd").cast("decimal(14,10)").alias("rate"))
    priced = grains.join(rates, grains["currency"] == rates["currency_code"], "left").select(
        surrogate_key("ip").alias("location_key"),
        exact_total(F.col("price"), F.col("amount"),
                    F.coalesce(F.col("rate"), F.lit(1).cast("decimal(14,10)"))).alias("total_price"),
    )
    return priced.groupBy("location_key").agg(
        sum_money("total_price").alias("revenue"),
        F.count("total_price").alias("priced_lines"),
    )


def country_report(per_ip: DataFrame, location: DataFrame) -> DataFrame:
    """The country report from per-IP totals (see ``reports.sales_by_country``)."""
    sales = per_ip.select("location_key", F.col("revenue").alias("total_price"), "priced_lines")
    locations = dimensions.dim_location(location).select("location_key", "country_long")
    joined = sales.join(locations, "location_key", "left")
    per_country = joined.groupBy("country_long").agg(
        F.sum("priced_lines").cast("bigint").alias("sales_count"),
        sum_money("total_price").alias("total_revenue"),
    )
    return per_country.select(
        "country_long", "sales_count",
        dollars("total_revenue").alias("total_revenue"),
        reports._rank_by_revenue().alias("revenue_rank"),
    )


def run_sales_by_country(spark: SparkSession, summary_dir: str, currency_exchange: DataFrame,
                         location: DataFrame, report_path: str, checkpoint: str,
                         summary_glob: str = "summary*.parquet") -> DataFrame:
    """Process every summary file available under ``summary_dir`` (resuming
    from ``checkpoint``), keep the report at ``report_path`` current, and
    return the report."""
    events = spark.readStream.schema(SCHEMAS["summary"]).parquet(f"{summary_dir}/{summary_glob}")
    per_ip = revenue_per_ip(events, currency_exchange)

    def write_report(batch: DataFrame, batch_id: int) -> None:
        country_report(batch, location).write.mode("overwrite").parquet(report_path)

    query = (per_ip.writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(write_report)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return spark.read.parquet(report_path).orderBy("revenue_rank")
