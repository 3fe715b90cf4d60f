"""Visits and campaigns across the borders of hours and days, the key check on
small facts, crawl states, and the chain from raw data to reports."""

from __future__ import annotations

from shopflow import jobs
from shopflow.plans import key_checks, visitors
from shopflow.sources.tables import SCHEMAS
from tests.conftest import rows_of_spark

DAY = 86400


def events(spark, rows):
    """Events from dicts; fields left out are NULL."""
    empty = spark.createDataFrame([], SCHEMAS["summary"])
    return spark.createDataFrame([tuple(r.get(c) for c in empty.columns) for r in rows], empty.schema)


def test_visit_crosses_hours_and_midnight(spark):
    times = [*range(DAY - 5400, DAY + 5401, 1800), DAY + 7202]
    rows = [{"ip": "a", "time_stamp": t, "product_id": t % 7, "collection": "x"} for t in times]
    got = visitors.visitor_sessions(events(spark, rows + rows[:2] + [{"ip": "a"}, {"time_stamp": 5}]))
    products = len({t % 7 for t in times[:-1]})
    assert sorted(map(tuple, got.collect())) == [
        ("a", DAY - 5400, DAY + 5400, 7, products, False), ("a", DAY + 7202, DAY + 7202, 1, 1, False)]


def test_campaign_of_an_earlier_day(spark):
    line = {"product_id": 1, "amount": 2, "price": "1.50", "currency": "USD",
            "option": [{"option_label": "alloy", "value_label": "gold"}]}
    sale = {"collection": "checkout_success", "cart_products": [line]}
    rows = [{"ip": "a", "time_stamp": 10, "utm_source": "mail"},
            {"ip": "a", "time_stamp": 10, "utm_source": "mail", "utm_medium": "x"},
            {"ip": "a", "time_stamp": 5 * DAY, "utm_source": "None"},
            {"ip": "a", "time_stamp": 9 * DAY + 2, "utm_source": "later"},
            {"ip": "a", "time_stamp": 9 * DAY + 1, **sale}, {"ip": "b", "time_stamp": 20, **sale}, {"ip": "a", **sale}]
    rates = spark.createDataFrame([], SCHEMAS["currency_exchange"])
    got = visitors.sales_by_campaign(events(spark, rows), rates)
    assert set(map(tuple, got.collect())) == {("mail", "x", 1, 3.0), (None, None, 2, 6.0)}


def test_key_check_counts_rows(spark):
    fact = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), (None,)], "k string")
    dimension = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "id string")
    got = key_checks.check_keys({"f": fact, "g": fact.limit(0)}, {("f", "k"): (dimension, "id"), ("g", "k"): (dimension, "id")})
    assert set(map(tuple, got.collect())) == {("f", "k", 5, 2, 2), ("g", "k", 0, 0, 0)}


def test_warehouse_keys(spark, sf001):
    rows = jobs.check_warehouse_keys(spark, sf001).collect()
    checkout, behavior = jobs.fact_checkout_success(spark, sf001).count(), jobs.fact_behavior(spark, sf001).count()
    assert sorted(r.fact_rows for r in rows) == sorted([checkout] * 5 + [behavior] * 7)
    assert all(r.unmatched_rows == 0 for r in rows if r.key_column == "alloy_key")


def test_crawl_status_agrees_with_resumed_frontier(spark, sf001):
    status = jobs.crawl_status(spark, sf001)
    pending = {r.url for r in status.where("status in ('incomplete', 'failed', 'not_fetched')").collect()}
    assert pending == {r.url for r in jobs.resume_crawl_frontier(spark, sf001).collect()}
    assert status.groupBy().sum("times_listed").first()[0] == jobs.product_urls(spark, sf001).count()


def test_chain_from_raw_data(spark, odd):
    first = jobs.build_warehouse_from_raw(spark, odd)
    before = rows_of_spark(first)
    assert len(before) == 17 and rows_of_spark(jobs.build_warehouse_from_raw(spark, odd)) == before
    totals = {name: total for name, _, total in before}
    assert totals["sales_by_month"] == totals["fact_checkout_success"] and totals["dim_alloy"] is None
