"""Typing stored tables, also those whose nested columns are JSON text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopflow import jobs
from shopflow.sources import tables
from shopflow.sources.tables import column_figures, schema_of, stored_table, typed, typed_json_lines
from tests.conftest import rows_of_spark


@pytest.mark.parametrize("tables_dir", ["sf001", "odd"])
def test_columns_stored_as_json_text(spark, tables_dir, request, tmp_path):
    """Exporting columns as JSON text and typing them again loses nothing."""
    summary = stored_table(spark, request.getfixturevalue(tables_dir), "summary")
    as_text = [F.to_json(c, {"ignoreNullFields": "false"}).alias(c) if c in ("option", "cart_products") else F.col(c).cast("string").alias(c)
               if c in ("time_stamp", "order_id") else F.col(c) for c in summary.columns]
    summary.select(*as_text).write.parquet(str(tmp_path / "summary.parquet"))
    stored = stored_table(spark, str(tmp_path), "summary")
    assert dict(stored.dtypes)["option"] == dict(stored.dtypes)["time_stamp"] == "string"
    assert rows_of_spark(typed(stored, "summary")) == rows_of_spark(typed(summary, "summary"))
    assert rows_of_spark(column_figures(stored, "summary")) == rows_of_spark(column_figures(summary, "summary"))


def test_figures_read_every_column(spark, sf001):
    rows = jobs.load_sources(spark, sf001).collect()
    assert [(r.table_name, r.column_name) for r in rows] == [(t, f.name) for t in tables.WAREHOUSE_SOURCES for f in schema_of(t)]
    for name in tables.WAREHOUSE_SOURCES:
        stored = stored_table(spark, sf001, name).toPandas()
        for r in (r for r in rows if r.table_name == name):
            assert (r.row_count, r.value_count, r.unreadable_count) == (len(stored), stored[r.column_name].notna().sum(), 0)
    assert len({r.checksum for r in rows}) == len(rows)


def test_text_that_does_not_fit(spark):
    # Made-up exports of the catalog.
    stored = spark.createDataFrame([("7", "Ring", "1.5"), ('"8"', None, "1.5 x"), ("ring", "Ring", "null"), ("[1]", "", None)],
                                   "item_id string, item_name string, price string")
    assert [(r.item_id, r.item_name, r.price, r.dimension5) for r in typed(stored, "product").collect()] == [
        (7, "Ring", 1.5, None), (8, None, None, None), (None, "Ring", None, None), (None, "", None, None)]
    figures = {r.column_name: (r.value_count, r.unreadable_count) for r in column_figures(stored, "product").collect()}
    assert (figures["item_id"], figures["price"], figures["item_name"], figures["dimension5"]) == ((2, 2), (1, 2), (3, 0), (0, 0))


def test_wrongly_typed_columns_are_refused(spark):
    stored = spark.createDataFrame([(1.5, 3)], "item_id double, item_name int")
    with pytest.raises(TypeError, match="item_id is double, not bigint; item_name is int, not string"):
        typed(stored, "product")


def test_exported_events_can_be_loaded(spark, sf001):
    exported = typed_json_lines(jobs.export_summary_jsonl(spark, sf001), "summary")
    cleaned = jobs.clean_event_log(spark, sf001)
    same = ["ip", "collection", "local_time", "order_id", "recommendation_product_position", "utm_source"]
    assert rows_of_spark(exported.select(*same)) == rows_of_spark(cleaned.select(*same))
    assert exported.where("size(cart_products) > 0").count() == cleaned.where("size(cart_products) > 0").count() > 0
