"""Physical-plan properties the jobs rely on at scale: filters and column
pruning reach the Parquet scan, cleaning never shuffles, the warehouse path
runs no Python, and the category dimension scans the catalog once."""

from __future__ import annotations

import contextlib
import io

from shopflow.operators import cleaning
from shopflow.plans import dimensions, facts, reports
from shopflow.sources import event_log
from shopflow.sources.tables import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_checkout_fact_pushes_filter_and_prunes(spark, sf001):
    plan = _plan(facts.fact_checkout_success(read_table(spark, sf001, "summary"),
                                             read_table(spark, sf001, "currency_exchange")))
    assert "EqualTo(collection,checkout_success)" in plan
    scan = plan[plan.index("Scan parquet"):]
    read_schema = scan[scan.index("ReadSchema:"):].splitlines()[0]
    assert "user_agent" not in read_schema and "option:array" in read_schema
    assert "Python" not in plan


def test_cleaning_is_narrow(spark, sf001):
    docs = event_log.read_event_lines(read_table(spark, sf001, "event_lines"), with_text=True)
    plan = _plan(cleaning.typed_events(cleaning.clean_documents(docs)))
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_reports_run_on_the_jvm(spark, sf001):
    summary = read_table(spark, sf001, "summary")
    sales = facts.checkout_sales(summary, read_table(spark, sf001, "currency_exchange"))
    product = read_table(spark, sf001, "product")
    plan = _plan(reports.sales_by_category(sales, dimensions.dim_product(summary, product),
                                           dimensions.dim_category(product)))
    assert "Python" not in plan


def test_category_dimension_scans_once(spark, sf001):
    plan = _plan(dimensions.dim_category(read_table(spark, sf001, "product")))
    tree = plan.split("\n\n")[0]
    assert tree.count("Scan parquet") == 1
