"""The shop's fixed rules on small, hand-built rows with hand-derived answers,
odd rows included, and a worked checkout-to-reports example."""

from __future__ import annotations

from decimal import Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from shopflow.functions.alloys import conform_alloy
from shopflow.functions.keys import surrogate_key
from shopflow.functions.prices import parse_price, parse_price_locale_aware
from shopflow.operators.currency import exact_total
from shopflow.plans import dimensions, facts, reports
from shopflow.sources.tables import SCHEMAS

PRICES = [
    ("999.00", 999.0, 999.0),
    ("1,234.56", 1234.56, 1234.56),
    ("1.234,56", 1234.56, 1234.56),
    ("1234٫56", 1234.56, 1234.56),
    ("1234.56", 123456.0, 1234.56),
    ("1'234.56", 123456.0, 1234.56),
    ("12.5", 125.0, 12.5),
    ("1,234", 1.234, 1234.0),
    ("1 234,56", None, 1234.56),
    ("1,234,567", None, 1234567.0),
    ("", None, None),
    (None, None, None),
    ("175822", 175822.0, 175822.0),
    ("1,234.56\n", None, None),
    ("abc", None, None),
]


def test_price_rules(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in PRICES], "t string")
    got = df.select("t", parse_price("t").cast("double").alias("a"),
                    parse_price_locale_aware("t").cast("double").alias("b")).collect()
    assert [(r.t, r.a, r.b) for r in got] == PRICES


ALLOYS = [
    ("white-585", "white 585"), ("white_585", "white 585"), ("white 585 matt", "white 585"),
    ("red_white-375", "red white 375"), ("rose_gold", "rose gold"), ("gold585", "gol 585"),
    ("14K Gold", "1 14"), ("", "unknown"), (None, "unknown"), ("Weiß-585", "Weiß 585"),
    ("white-585 ", "white 585"), ("  ", "  "),
]


def test_alloy_rule(spark):
    df = spark.createDataFrame(ALLOYS, "code string, want string")
    assert [(r.code, r.got) for r in df.select("code", conform_alloy("code").alias("got")).collect()] == \
        [(c, w) for c, w in ALLOYS]


def test_surrogate_keys(spark):
    df = spark.createDataFrame([(None, None), ("", None)], "a string, b string")
    got = df.select(surrogate_key("a").alias("one"), surrogate_key("a", "b").alias("two")).collect()
    assert got[0].one == got[1].one == "d41d8cd98f00b204e9800998ecf8427e"
    assert got[0].two == "336d5ebc5436534e61d16e63ddfca327"


def test_time_dimension_sunday(spark):
    summary = spark.createDataFrame([(1570320000,), (None,)], "time_stamp bigint")
    rows = {r.time_stamp: r for r in dimensions.dim_timestamp(summary).collect()}
    sunday = rows[1570320000]
    assert sunday.date_key == "a834ca1997944880f1935e1aa388a950"
    assert (sunday.day_of_week, sunday.day_of_week_string, sunday.day_of_week_short) == (1, "Sunday", "Sun")
    assert sunday.is_weekday_or_weekend == "Weekend"
    assert rows[None].date_key == "d41d8cd98f00b204e9800998ecf8427e"
    assert rows[None].is_weekday_or_weekend == "Weekend"
    assert rows[None].day_of_week_string is None


def _checkout(t, ip, lines):
    return (t, ip, "checkout_success", None, None, None, None, None, None, None, [], lines,
            None, None, None, None, None)


def _line(product, price, amount, currency, alloy="yellow-585"):
    options = [("alloy", alloy)] if alloy else []
    return (product, amount, price, currency, options)


@pytest.fixture()
def worked_example(spark):
    t = 1570320000
    # Made-up checkout events: a repeated line, a currency without a rate, a line
    # without options and an IP without a location row.
    events = [
        _checkout(t, "A", [_line(1, "1.000,00", 2, "EUR")]),
        _checkout(t, "A", [_line(1, "1.000,00", 2, "EUR")]),
        _checkout(t + 1, "B", [_line(2, "50.00", 1, "XXX"), _line(1, "70.00", 1, "EUR", alloy=None)]),
        _checkout(t + 2, "C", [_line(3, "25.00", 2, "USD")]),
    ]
    summary = spark.createDataFrame(events, SCHEMAS["summary"])
    rates = spark.createDataFrame([("EUR", 1.1), ("USD", 1.0)], "currency_code string, r double").select(
        "currency_code", F.col("r").cast("decimal(14,10)").alias("exchange_rate_to_usd"))
    location = spark.createDataFrame(
        [("A", "DE", "Germany", "Berlin", "Berlin", "10115"), ("B", "-", "-", "-", "-", "-")],
        SCHEMAS["location"])
    product = spark.createDataFrame(
        [(1, "Band", 10.0, "in stock", "Rings", "Gold", None, None, None, None),
         (2, "Stud", 5.0, "in stock", "", "Earrings", None, None, None, None)], SCHEMAS["product"])
    return summary, rates, location, product


def test_worked_example(spark, worked_example):
    summary, rates, location, product = worked_example
    fact = facts.fact_checkout_success(summary, rates)
    assert sorted(r.total_price for r in fact.collect()) == [50.0, 50.0, 2200.0]
    sales = facts.checkout_sales(summary, rates)
    locations = dimensions.dim_location(location)
    products = dimensions.dim_product(summary, product)
    by_country = {r.country_long: (r.sales_count, r.total_revenue, r.revenue_rank)
                  for r in reports.sales_by_country(sales, locations).collect()}
    assert by_country == {"Germany": (1, 2200.0, 1), "Unknown": (1, 50.0, 2), None: (1, 50.0, 2)}
    by_product = {r.product_name: (r.total_revenue, r.products_sold, r.revenue_rank)
                  for r in reports.sales_by_product(sales, products).collect()}
    assert by_product == {"Band": (2200.0, 1, 1), "Stud": (50.0, 1, 2), "Unknown": (50.0, 1, 2)}
    by_month = [tuple(r) for r in reports.sales_by_month(sales).collect()]
    assert by_month == [(2019, 10, 2300.0, 1)]
    seconds = dimensions.dates_with_seconds(summary)
    assert [r.total_revenue for r in reports.sales_by_month(sales, seconds).collect()] == [6900.0]
    categories = dimensions.dim_category(product)
    plain = {r.category_name: r.total_revenue for r in reports.sales_by_category(sales, products, categories).collect()}
    assert plain == {"Rings": 2200.0, "Gold": 0.0, "Earrings": 0.0}
    skip = {r.category_name: r.total_revenue
            for r in reports.sales_by_category(sales, products, categories, skip_blank=True).collect()}
    assert skip == {"Rings": 2200.0, "Gold": 0.0, "Earrings": 50.0}
    kept = facts.fact_checkout_success(summary, rates, keep_optionless=True)
    assert sorted(r.total_price for r in kept.collect()) == [50.0, 50.0, 77.0, 2200.0]


def test_facts_with_absurd_prices(spark, worked_example):
    """Made-up prices of 30 digits and more stay in the facts and reports."""
    summary, rates, location, _ = worked_example
    lines = [_line(4, "1" + "0" * 30, 1, "USD"), _line(4, "9" * 90, 9, "EUR"), _line(4, "0,123456789012", 1000, "USD")]
    more = summary.unionByName(spark.createDataFrame([_checkout(1570320009, "C", lines)], summary.schema))
    fact = {r.price: r.total_price for r in facts.fact_checkout_success(more, rates).collect() if r.product_key == 4}
    assert fact == {1e30: 1e30, 1e90: pytest.approx(9.9e90), 0.123456789012: 123.46}
    assert {r.price for r in facts.fact_behavior(more).collect() if r.product_key == 4} == set(fact)
    report = reports.sales_by_country(facts.checkout_sales(more, rates), dimensions.dim_location(location)).collect()
    assert [(r.country_long, r.revenue_rank) for r in sorted(report, key=lambda r: r.revenue_rank)] == [
        (None, 1), ("Germany", 2), ("Unknown", 3)]


def test_reconcile_totals(spark, sf001):
    from shopflow import jobs

    rows = {r.report: r for r in jobs.reconcile_revenue_totals(spark, sf001).collect()}
    fact_total = sum(r.total_price or 0 for r in jobs.fact_checkout_success(spark, sf001).collect())
    assert set(rows) == {"sales_by_country", "sales_by_product", "sales_by_month", "sales_by_category"}
    for name, row in rows.items():
        report_total = sum(r.total_revenue or 0 for r in getattr(jobs, name)(spark, sf001).collect())
        assert row.fact_total == pytest.approx(fact_total, abs=0.005)
        assert row.report_total == pytest.approx(report_total, abs=0.005)
        assert row.difference == pytest.approx(report_total - fact_total, abs=0.005)
    assert rows["sales_by_month"].difference == pytest.approx(0, abs=0.005)


def test_locale_aware_facts(spark, worked_example):
    summary, rates, _, _ = worked_example
    fixed = sorted(r.price for r in facts.fact_checkout_success(summary, rates).collect())
    aware = sorted(r.price for r in facts.fact_checkout_success(summary, rates, locale_aware=True).collect())
    # Every price in the example is read the same way by both rules.
    assert fixed == aware == [25.0, 50.0, 1000.0]


def test_totals_to_the_cent(spark):
    """Totals whose exact value lies close to half a cent, and very large ones."""
    rows = [("951.33", 1, "1.0087719298"), ("0.5", 1, "0.01"), ("0.5", -1, "0.01"), ("12345678950", 10**12, "1.0087719298"), (None, 1, "1")]
    df = spark.createDataFrame(rows, "p string, n bigint, r string").selectExpr("p", "n", "cast(r as decimal(14,10)) r")
    totals = df.select(exact_total(F.col("p"), F.col("n"), F.col("r")).alias("t")).collect()
    got = [r.t and r.t.low for r in totals]
    cents = lambda p, n, r: (Decimal(p) * n * Decimal(r)).quantize(Decimal("0.01"), "ROUND_HALF_UP")
    with localcontext(prec=60):
        assert got == [None if p is None else cents(p, n, r) for p, n, r in rows]
    assert got[0] == Decimal("959.67")


def test_locations_of_unknown_places(spark):
    # Made-up locations.
    rows = [("1.1.1.1", "-", "-", "-", "-", "-"), ("2.2.2.2", "DE", "Germany", "Hesse", None, "60311"), ("2.2.2.2", "DE", "Germany", "Hesse", None, "60311")]
    df = spark.createDataFrame(rows, "ip string, country_short string, country_long string, region string, city string, zipcode string")
    got = dimensions.dim_location(df).collect()
    assert len(got) == 2 and {r.country_long for r in got} == {"Unknown", "Germany"}
