"""Pricing cart lines in US dollars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.money import dollars, long_product, money
from shopflow.functions.prices import parse_price, parse_price_locale_aware
from shopflow.operators.options import cart_lines

DEFAULT_RATE = 1
RATE_DECIMALS = 10


# Characters and decimals of a price, and a quantity, up to which they are multiplied
# as decimals.
SHORT_PRICE, SHORT_DECIMALS, SHORT_QUANTITY = 13, 6, 10**6


def _short_total(price: Column, amount: Column, rate: Column | None) -> Column:
    """A DECIMAL(22,6) price times a DECIMAL(14,10) rate is exact. Times a quantity
    it would need more digits than a decimal has, so the whole and the
    fractional part of the price in dollars are multiplied apart, and only the
    second is rounded."""
    number = price.cast("decimal(22,6)")
    each = (number if rate is None else number * rate).cast("decimal(37,16)")
    whole = F.floor(each).cast("decimal(21,0)")
    quantity = amount.cast("decimal(10,0)")
    cents = F.round((each - whole).cast("decimal(17,16)") * quantity, 2)
    return ((whole * quantity).cast("decimal(36,0)") + cents).cast("decimal(38,2)")


def exact_total(price: Column, amount: Column, rate: Column | None = None) -> Column:
    """``round(price x amount [x rate], 2)``, half away from zero, as an amount of
    money (see ``shopflow.functions.money``). NULL when price or amount is NULL.

    ``price`` is the text that ``parse_price`` gives and may have any length;
    ``rate`` is a DECIMAL(14,10).
    """
    point = F.instr(price, ".")
    short = ((F.length(price) <= SHORT_PRICE) & ((point == 0) | (F.length(price) - point <= SHORT_DECIMALS))
             & amount.between(-SHORT_QUANTITY, SHORT_QUANTITY))
    quantity = amount.cast("decimal(19,0)")
    factor = quantity if rate is None else quantity * (rate * 10**RATE_DECIMALS).cast("decimal(14,0)")
    return F.when(short, money(_short_total(price, amount, rate))).when(
        price.isNotNull() & amount.isNotNull(), long_product(price, factor, 0 if rate is None else RATE_DECIMALS))


def rates_lookup(currency_exchange: DataFrame) -> DataFrame:
    """The rate table as a join side. No hint is given: the planner
    broadcasts it because its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks
    at run time), and falls back to a shuffle join if it ever grows past it."""
    return currency_exchange.select(
        F.col("currency_code").alias("_rate_currency"),
        F.col("exchange_rate_to_usd").cast("decimal(14,10)").alias("_rate"),
    )


def with_usd_rate(lines: DataFrame, currency_exchange: DataFrame, currency_col: str = "currency",
                  default_rate: float = DEFAULT_RATE) -> DataFrame:
    """Add ``_rate``: the rate whose code equals the currency text exactly,
    ``default_rate`` when there is none."""
    rates = rates_lookup(currency_exchange)
    joined = lines.join(rates, lines[currency_col] == rates["_rate_currency"], "left")
    return joined.withColumn(
        "_rate", F.coalesce(F.col("_rate"), F.lit(default_rate).cast("decimal(14,10)"))
    ).drop("_rate_currency")


def convert_currency(summary: DataFrame, currency_exchange: DataFrame,
                     collection: str = "checkout_success", locale_aware: bool = False) -> DataFrame:
    """Every non-NULL cart line of ``collection`` events priced in US dollars.

    Options are ignored and repeats kept. The rate is looked up by exact
    currency text and defaults to 1; ``total_price = round(price x amount x
    rate, 2)``. ``locale_aware=True`` reads prices with the locale-aware rule.
    """
    reader = parse_price_locale_aware if locale_aware else parse_price
    lines = cart_lines(summary.where(F.col("collection") == collection))
    priced = with_usd_rate(lines.withColumn("_price", reader("price")), currency_exchange)
    totals = priced.withColumn("total", exact_total(F.col("_price"), F.col("amount"), F.col("_rate")))
    return totals.select(
        "time_stamp", "ip", "line_pos", "product_id",
        F.col("_price").cast("double").alias("price"),
        "amount", "currency",
        F.col("_rate").cast("double").alias("exchange_rate_to_usd"),
        dollars("total").alias("total_price"),
    )
