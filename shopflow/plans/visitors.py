"""What visitors do in the shop: their visits, what they view and buy, and the
campaigns that bring them.

One IP address can hold a large share of all events. Its events are therefore
ordered within short spans of time, and only one row per span is ordered over
the visitor's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.money import MONEY, dollars, sum_money
from shopflow.operators.currency import exact_total, with_usd_rate
from shopflow.plans.facts import CHECKOUT, checkout_grains

VIEW = "view_product_detail"
ADD_TO_CART = "add_to_cart_action"
LONGEST_PAUSE = 1800
# Texts that cleaned events carry where there was no campaign.
NO_CAMPAIGN = ["", "None", "False"]

HOUR, DAY = 3600, 86400


def _start_after_pause(start: Column, previous_end: Column, pause: int) -> Column:
    return F.when(F.coalesce(start - previous_end > pause, F.lit(True)), start)


def visitor_sessions(summary: DataFrame, pause: int = LONGEST_PAUSE) -> DataFrame:
    """One row per visit: the events of an IP that follow each other within
    ``pause`` seconds. Events equal in every column count once; those without
    IP or time belong to no visit."""
    events = summary.where("ip is not null and time_stamp is not null").distinct()
    rows = events.groupBy("ip", "time_stamp", "product_id").agg(
        F.count(F.lit(1)).alias("events"), F.max(F.col("collection") == CHECKOUT).alias("purchased"))
    within_hour = Window.partitionBy("ip", F.floor(F.col("time_stamp") / HOUR)).orderBy("time_stamp")
    starts = rows.withColumn("start", _start_after_pause(
        F.col("time_stamp"), F.lag("time_stamp").over(within_hour), pause))
    rows = starts.withColumn("start", F.last("start", ignorenulls=True).over(within_hour))
    runs = rows.groupBy("ip", "start").agg(F.max("time_stamp").alias("end"))
    history = Window.partitionBy("ip").orderBy("start")
    runs = runs.withColumn("session_start", _start_after_pause(F.col("start"), F.lag("end").over(history), pause))
    runs = runs.select("ip", "start", F.last("session_start", ignorenulls=True).over(history).alias("session_start"))
    return rows.join(runs, ["ip", "start"]).groupBy("ip", "session_start").agg(
        F.max("time_stamp").alias("session_end"),
        F.sum("events").alias("event_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.coalesce(F.max("purchased"), F.lit(False)).alias("purchased"),
    )


def product_conversion(summary: DataFrame) -> DataFrame:
    """Per product, how many visitors viewed it, put it in the cart and bought
    it, and the share of its viewers who bought it."""
    bought = F.transform("cart_products", lambda line: line["product_id"])
    products = F.when(F.col("collection") == CHECKOUT, bought).otherwise(F.array("product_id"))
    seen = summary.where(F.col("collection").isin(VIEW, ADD_TO_CART, CHECKOUT) & F.col("ip").isNotNull()).select(
        "ip", "collection", F.explode(products).alias("product_id")).where("product_id is not null")
    visitors = seen.groupBy("product_id", "ip").agg(
        *[F.max(F.col("collection") == event).alias(name)
          for name, event in [("viewed", VIEW), ("carted", ADD_TO_CART), ("bought", CHECKOUT)]])
    viewers = F.count_if("viewed")
    return visitors.groupBy("product_id").agg(
        viewers.alias("viewers"),
        F.count_if("carted").alias("cart_visitors"),
        F.count_if("bought").alias("buyers"),
        F.try_divide(F.count_if(F.col("viewed") & F.col("bought")), viewers).alias("conversion_rate"),
    )


def sales_by_campaign(summary: DataFrame, currency_exchange: DataFrame) -> DataFrame:
    """Checkout revenue by the campaign that brought the buyer last, at or
    before the purchase. Sales without one form the (NULL, NULL) group."""
    sales = with_usd_rate(checkout_grains(summary), currency_exchange).select(
        "ip", "time_stamp", F.lit(None).cast("struct<utm_source: string, utm_medium: string>").alias("campaign"),
        exact_total(F.col("price"), F.col("amount"), F.col("_rate")).alias("total"), F.lit(1).alias("sale"))
    touches = summary.where(
        F.col("ip").isNotNull() & F.col("time_stamp").isNotNull() & ~F.col("utm_source").isin(NO_CAMPAIGN)
    ).select("ip", "time_stamp", F.struct("utm_source", "utm_medium").alias("campaign"),
             F.lit(None).cast(MONEY).alias("total"), F.lit(0).alias("sale"))
    day = F.floor(F.col("time_stamp") / DAY).alias("day")
    seconds = sales.unionByName(touches).groupBy("ip", day, "time_stamp").agg(
        F.max("campaign").alias("campaign"), sum_money("total").alias("revenue"), F.count("total").alias("priced"),
        F.sum("sale").alias("sales"))

    touched = F.when(F.col("campaign").isNotNull(), F.col("time_stamp"))
    days = seconds.groupBy("ip", "day").agg(F.max_by("campaign", touched).alias("last"))
    earlier_days = Window.partitionBy("ip").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("ip", "day", F.last("last", ignorenulls=True).over(earlier_days).alias("earlier"))
    within_day = Window.partitionBy("ip", "day").orderBy("time_stamp")
    credited = seconds.withColumn("campaign", F.last("campaign", ignorenulls=True).over(within_day)).where("sales > 0")
    credited = credited.join(days, ["ip", "day"], "left").withColumn("campaign", F.coalesce("campaign", "earlier"))
    return credited.groupBy("campaign.utm_source", "campaign.utm_medium").agg(
        F.sum("priced").alias("sales_count"), sum_money("revenue").alias("total_revenue"),
    ).withColumn("total_revenue", dollars("total_revenue"))
