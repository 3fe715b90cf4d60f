"""The two fact tables of the star schema.

Both collapse exploded option rows to a grain with one hash aggregate whose
partial stage runs before the shuffle. The grain includes the event second, so
the shuffle spreads evenly even when one IP or product dominates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.alloys import conform_alloy
from shopflow.functions.calendar import date_text, utc_date
from shopflow.functions.keys import surrogate_key
from shopflow.functions.money import dollars
from shopflow.functions.prices import ZERO, parse_price, parse_price_locale_aware
from shopflow.operators.currency import exact_total, with_usd_rate
from shopflow.operators.options import PIVOT_ATTRIBUTES, cart_lines, option_value

CHECKOUT = "checkout_success"

FACT_CHECKOUT_COLUMNS = [
    "date_key", "location_key", "product_key", "alloy_key", "diamond_key", "price", "amount",
    "currency", "exchange_rate_to_usd", "total_price",
]

FACT_BEHAVIOR_COLUMNS = [
    "date_key", "location_key", "product_key", "alloy_key", "diamond_key", "pearl_key", "stone_key",
    "price", "amount", "currency", "collection", "total_price",
]


def _price_reader(locale_aware: bool):
    return parse_price_locale_aware if locale_aware else parse_price


def checkout_grains(summary: DataFrame, keep_optionless: bool = False, locale_aware: bool = False) -> DataFrame:
    """Checkout cart lines collapsed to (time_stamp, ip, product_id, price,
    amount, currency), price parsed first, with the largest ``alloy`` and
    ``diamond`` value labels.

    By default lines without options drop out, as the warehouse always did;
    ``keep_optionless=True`` keeps them so no purchase is lost.
    ``locale_aware=True`` reads prices with the locale-aware rule instead of
    the shop's fixed rule.
    """
    lines = cart_lines(summary.where(F.col("collection") == CHECKOUT))
    explode = F.explode_outer if keep_optionless else F.explode
    options = lines.select(
        "time_stamp", "ip", "product_id", _price_reader(locale_aware)("price").alias("price"), "amount",
        "currency", explode("options").alias("opt"),
    )
    return options.groupBy("time_stamp", "ip", "product_id", "price", "amount", "currency").agg(
        F.max(F.when(F.col("opt.option_label") == "alloy", F.col("opt.value_label"))).alias("alloy"),
        F.max(F.when(F.col("opt.option_label") == "diamond", F.col("opt.value_label"))).alias("diamond"),
    )


def checkout_sales(summary: DataFrame, currency_exchange: DataFrame, keep_optionless: bool = False,
                   locale_aware: bool = False) -> DataFrame:
    """The checkout fact with the USD total kept as an exact amount of money and
    the UTC sale date alongside: every report sums money from this, and the
    published fact is a projection of it.

    The rate table is tiny; the planner broadcasts it after checking its size.
    """
    grains = with_usd_rate(checkout_grains(summary, keep_optionless, locale_aware), currency_exchange)
    return grains.select(
        utc_date("time_stamp").alias("sale_date"),
        surrogate_key(date_text(utc_date("time_stamp"))).alias("date_key"),
        surrogate_key("ip").alias("location_key"),
        F.col("product_id").alias("product_key"),
        surrogate_key(conform_alloy("alloy")).alias("alloy_key"),
        surrogate_key("diamond").alias("diamond_key"),
        F.col("price").cast("double").alias("price"),
        "amount",
        "currency",
        F.col("_rate").cast("double").alias("exchange_rate_to_usd"),
        exact_total(F.col("price"), F.col("amount"), F.col("_rate")).alias("total_price"),
    )


def publish_checkout_fact(sales: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The published checkout fact columns of ``checkout_sales`` rows."""
    return sales.select(*FACT_CHECKOUT_COLUMNS[:-1], dollars("total_price").alias("total_price"),
                        *(carry or []))


def fact_checkout_success(summary: DataFrame, currency_exchange: DataFrame,
                          keep_optionless: bool = False, locale_aware: bool = False) -> DataFrame:
    """One row per purchased cart-line grain with dimension keys and the USD
    total ``round(price x amount x rate, 2)``.

    Identical output rows are legitimate (the event second is not an output
    column) and are not deduplicated.
    """
    return publish_checkout_fact(checkout_sales(summary, currency_exchange, keep_optionless, locale_aware))


def fact_behavior(summary: DataFrame, locale_aware: bool = False) -> DataFrame:
    """Option choices of every event type and cart line.

    Cart options come with their line's product, amount, currency and price
    text and no wide fields; top-level options come with the event's product
    and currency, amount 0 and price ``0.00``. NULL elements act as all-NULL
    options. Rows collapse to (time_stamp, ip, product_id, price, amount,
    currency, collection) with the pivoted alloy, diamond, pearl and stone
    values; the total ``round(price x amount, 2)`` stays in local currency and
    ``date_key`` is the UTC date itself.
    """
    wide_fields = [field for _, field in PIVOT_ATTRIBUTES.values()]
    carts = cart_lines(summary).select(
        "time_stamp", "ip", "product_id", "amount", "currency",
        _price_reader(locale_aware)("price").alias("price"), "collection",
        F.explode("options").alias("opt"),
    ).select(
        "time_stamp", "ip", "product_id", "amount", "currency", "price", "collection",
        F.col("opt.option_label").alias("option_label"),
        F.col("opt.value_label").alias("value_label"),
        *[F.lit(None).cast("string").alias(f) for f in wide_fields],
    )
    tops = summary.select(
        "time_stamp", "ip", "product_id", "currency", "collection", F.explode("option").alias("opt"),
    ).select(
        "time_stamp", "ip", "product_id",
        F.lit(0).cast("bigint").alias("amount"),
        "currency",
        # Top-level options carry the price text "0.00", which both rules read as 0.
        F.lit(ZERO).alias("price"),
        "collection",
        F.col("opt.option_label").alias("option_label"),
        F.col("opt.value_label").alias("value_label"),
        *[F.col(f"opt.{f}").alias(f) for f in wide_fields],
    )
    rows = carts.unionByName(tops)
    grains = rows.groupBy("time_stamp", "ip", "product_id", "price", "amount", "currency", "collection").agg(
        *[F.max(option_value(a)).alias(a) for a in PIVOT_ATTRIBUTES]
    )
    priced = grains.withColumn("total", exact_total(F.col("price"), F.col("amount")))
    return priced.select(
        utc_date("time_stamp").alias("date_key"),
        surrogate_key("ip").alias("location_key"),
        F.col("product_id").alias("product_key"),
        surrogate_key(conform_alloy("alloy")).alias("alloy_key"),
        surrogate_key("diamond").alias("diamond_key"),
        surrogate_key("pearl").alias("pearl_key"),
        surrogate_key("stone").alias("stone_key"),
        F.col("price").cast("double").alias("price"),
        "amount",
        "currency",
        "collection",
        dollars("total").alias("total_price"),
    )
