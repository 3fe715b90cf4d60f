"""Prices and amounts of any size against Python's exact fractions."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shopflow.functions.money import dollars, minus, money_from_double, sum_money, times
from shopflow.functions.prices import parse_price, parse_price_locale_aware
from shopflow.operators.currency import exact_total

# Made-up price texts: the number they stand for, by the shop's rule and by the last separator.
LONG_PRICES = [
    ("123456789012345678901234567890", "123456789012345678901234567890", "123456789012345678901234567890"),
    ("0,123456789012", "0.123456789012", "123456789012"),
    ("12345678901234567", "12345678901234567", "12345678901234567"),
    ("0,12345678", "0.12345678", "12345678"),
    ("007,50", "7.5", "7.5"),
    ("0,00", "0", "0"),
    (",5", "0.5", None),
    ("5,", "5", None),
    ("1,000.00", "1000", "1000"),
    ("9" * 400 + ",05", "9" * 400 + ".05", "9" * 400 + ".05"),
]


def test_prices_of_any_length(spark):
    rows = spark.createDataFrame(LONG_PRICES, "text string, fixed string, aware string")
    got = rows.select("text", parse_price("text").alias("fixed"), parse_price_locale_aware("text").alias("aware"))
    assert [tuple(row) for row in got.collect()] == LONG_PRICES
    shown = rows.select(parse_price("text").cast("double").alias("price")).collect()
    assert [row.price for row in shown] == [float(fixed) for _, fixed, _ in LONG_PRICES]


def cents(price, amount, rate):
    """The total in cents, half a cent rounded away from zero."""
    exact = Fraction(price) * abs(amount) * Fraction(rate or 1) * 100
    return (int(exact + Fraction(1, 2))) * (1 if amount >= 0 else -1)


def made_up_sales():
    rng = random.Random(8)
    rows = [("0.005", 1, None), ("0.0049999999999999999999999999999999999999999999999", 1, None), ("999999999999999999999999.995", 1, "1"),
            ("1", 2**63 - 1, "9999.9999999999"), ("9" * 40, -(2**63), "9999.9999999999"), ("7" * 49, 1, None), ("0." + "3" * 500, 3, "0.01"),
            ("9" * 30, 0, "1"), ("8", -1, None), ("0.5", 1, "0.01"), ("0.5", -1, "0.01")]
    for _ in range(300):
        whole = str(rng.randrange(10 ** rng.randrange(1, 31)))
        fraction = "".join(rng.choices("0123456789", k=rng.randrange(30))) + "5"
        rate = f"{rng.randrange(10**4)}.{rng.randrange(10**10):010d}" if rng.random() < 0.7 else None
        rows.append((rng.choice([whole, f"{whole}.{fraction}"]), rng.randrange(-(10 ** rng.randrange(1, 12)), 10 ** rng.randrange(1, 19)), rate))
    return rows


@pytest.mark.parametrize("with_rate", [True, False])
def test_totals_to_the_cent(spark, with_rate):
    sales = [row for row in made_up_sales() if (row[2] is not None) == with_rate]
    rows = spark.createDataFrame(sales, "price string, amount long, rate string").withColumn("rate", F.col("rate").cast("decimal(14,10)"))
    total = exact_total(F.col("price"), F.col("amount"), F.col("rate") if with_rate else None)
    got = rows.select(total.alias("total")).select("total", dollars("total").alias("dollars")).collect()
    for row, sale in zip(got, sales, strict=True):
        if abs(cents(*sale)) < 10**52:
            assert (int(row.total.high) * 10**26 + int(row.total.low * 100), row.total.huge) == (cents(*sale), 0), sale
        assert row.dollars == pytest.approx(cents(*sale) / 100, rel=1e-15)


def test_sums_never_fail(spark):
    """Sums of usual, negative and absurd amounts, in any order."""
    sales = [("10.01", 1), ("1" + "0" * 35, 9), ("1" + "0" * 35, -9), ("2.5", 1), ("0.01", -3), (None, 1), ("3", None)] * 50
    rows = spark.createDataFrame(sales, "price string, amount long")
    totals = rows.select(exact_total(F.col("price"), F.col("amount")).alias("total"))
    summed = totals.agg(sum_money("total").alias("sum"), F.count("total").alias("n"))
    row = summed.withColumn("known", money_from_double(F.lit(624.0))).select(dollars("sum").alias("sum"), "n", times("sum", F.lit(86400)).alias("times"), minus("sum", "known").alias("rest"))
    row = row.select("sum", "n", dollars("times").alias("times"), dollars("rest").alias("rest")).first()
    assert (row["sum"], row["times"], row.n, row.rest) == (624.0, 624.0 * 86400, 250, 0.0)
    assert totals.where("total is null").agg(sum_money("total").alias("sum")).first()["sum"] is None
    absurd = spark.createDataFrame([("9" * 200, 1), ("9" * 400, 1), ("5", 1)], "price string, amount long")
    absurd = absurd.select(exact_total(F.col("price"), F.col("amount")).alias("total"))
    got = absurd.select(dollars("total").alias("total")).collect()
    assert [row.total for row in got] == [pytest.approx(1e200), float("inf"), 5.0]
    assert absurd.agg(sum_money("total").alias("sum")).select(dollars("sum").alias("sum")).first()["sum"] == float("inf")
