"""Streams against their batch jobs, including a restart with new files and
late repeats; the incremental fact refresh against a full rebuild; and the
full warehouse rebuild."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopflow import jobs
from shopflow.plans import daily_fact, dimensions, facts, warehouse
from shopflow.session import cut_lineage
from shopflow.sources.tables import load_sources, read_table
from shopflow.streaming import cleaning as cleaning_stream
from shopflow.streaming import sales as sales_stream
from tests.conftest import rows_of_spark


def _split(src: str, name: str, folder: Path, parts: int):
    """Plan ``parts`` files of the table in ``folder``: their paths, the
    table and the row bounds of each part."""
    table = pq.read_table(f"{src}/{name}.parquet")
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    return [folder / f"{name}_part{i}.parquet" for i in range(parts)], table, bounds


def _write_part(table, bounds, i, path, repeat_first=False):
    """Write part ``i``; optionally append the first part's rows again, as
    late duplicates."""
    chunk = table.slice(bounds[i], bounds[i + 1] - bounds[i])
    if repeat_first:
        chunk = pa.concat_tables([chunk, table.slice(0, bounds[1])])
    pq.write_table(chunk, path)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_stream_sales_restart_matches_batch(spark, tables, request):
    tables_dir = request.getfixturevalue(tables)
    scratch = Path(tempfile.mkdtemp(prefix="stream-sales-"))
    landing = scratch / "landing"
    landing.mkdir()
    paths, table, bounds = _split(tables_dir, "summary", landing, 2)
    rates = read_table(spark, tables_dir, "currency_exchange")
    location = read_table(spark, tables_dir, "location")
    run = lambda: sales_stream.run_sales_by_country(
        spark, str(landing), rates, location, str(scratch / "report"), str(scratch / "checkpoint"))
    _write_part(table, bounds, 0, paths[0])
    run().collect()
    # The second file arrives after a stop, with the first file's rows repeated late.
    _write_part(table, bounds, 1, paths[1], repeat_first=True)
    got = run()
    want = jobs.sales_by_country(spark, tables_dir)
    assert rows_of_spark(got) == rows_of_spark(want)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_stream_clean_restart_matches_batch(spark, tables, request):
    tables_dir = request.getfixturevalue(tables)
    scratch = Path(tempfile.mkdtemp(prefix="stream-clean-"))
    landing = scratch / "landing"
    landing.mkdir()
    paths, table, bounds = _split(tables_dir, "event_lines", landing, 2)
    run = lambda: cleaning_stream.run_clean_event_log(
        spark, str(landing), str(scratch / "events"), str(scratch / "counts"), str(scratch / "checkpoint"))
    _write_part(table, bounds, 0, paths[0])
    run().collect()
    _write_part(table, bounds, 1, paths[1])
    got = run()
    want = jobs.clean_event_log(spark, tables_dir)
    assert got.select("line_id").distinct().count() == got.count()
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)
    counts = spark.read.parquet(str(scratch / "counts")).groupBy().sum().collect()[0]
    batch_counts = jobs.ingest_counts(spark, tables_dir).collect()[0]
    assert counts["sum(kept_records)"] == batch_counts.kept_records
    assert counts["sum(blank_records)"] == batch_counts.blank_records


def _fact(summary, rates):
    return rows_of_spark(facts.fact_checkout_success(summary, rates))


def test_refresh_by_day(spark, sf001):
    summary = read_table(spark, sf001, "summary")
    rates = read_table(spark, sf001, "currency_exchange")
    path = tempfile.mkdtemp(prefix="fact-by-day-") + "/fact"
    # An earlier run saw only the events up to 2019-11-01.
    earlier = summary.where("time_stamp < 1572566400 or time_stamp is null")
    assert rows_of_spark(daily_fact.refresh_checkout_fact(earlier, rates, path)) == _fact(earlier, rates)
    november = [dt.date(2019, 11, day) for day in range(1, 31)] + [dt.date(2019, 12, 1)]
    for _ in range(2):
        stored = daily_fact.refresh_checkout_fact(summary, rates, path, november)
        assert rows_of_spark(stored) == _fact(summary, rates)


def test_refresh_removes_vanished_sales(spark, sf001):
    summary = read_table(spark, sf001, "summary")
    rates = read_table(spark, sf001, "currency_exchange")
    path = tempfile.mkdtemp(prefix="fact-by-day-") + "/fact"
    daily_fact.refresh_checkout_fact(summary, rates, path)
    day = dt.date(2019, 10, 9)
    left = summary.where(~daily_fact.on_dates([day, None]))
    assert _fact(left, rates) != _fact(summary, rates)
    # Events without a time have changed too, but only the day is refreshed at first.
    undated = summary.where("time_stamp is null")
    stored = daily_fact.refresh_checkout_fact(left, rates, path, [day])
    assert rows_of_spark(stored) == _fact(left.union(undated), rates)
    assert rows_of_spark(daily_fact.refresh_checkout_fact(left, rates, path, [None])) == _fact(left, rates)
    assert rows_of_spark(daily_fact.refresh_checkout_fact(left.limit(0), rates, path)) == {}


def test_materialize_warehouse(spark, sf001):
    listed = {r.table_name: r for r in jobs.materialize_warehouse(spark, sf001).collect()}
    assert len([t for t, r in listed.items() if r.layer == "transform"]) == 13
    assert len([t for t, r in listed.items() if r.layer == "report"]) == 4
    assert listed["rp_sale_by_country"].row_count == jobs.sales_by_country(spark, sf001).count()
    assert listed["fact_checkout_success"].row_count == jobs.fact_checkout_success(spark, sf001).count()
    sources = {r.table_name: r.row_count for r in jobs.load_sources(spark, sf001).collect()}
    assert sources["summary"] == read_table(spark, sf001, "summary").count()


def test_stopped_rebuild_changes_nothing(spark, odd, tmp_path, monkeypatch):
    """All tables are those of one build, and one that ends half-way isn't seen."""
    root = str(tmp_path / "warehouse")
    assert warehouse.stored_warehouse(spark, root) == {}
    sources = load_sources(spark, odd)
    rows = lambda written: {name: rows_of_spark(table) for name, table in written.items()}
    first = rows(warehouse.write_warehouse(sources, root))
    assert len(first) == 17
    fewer = sources | {"summary": sources["summary"].where("time_stamp % 2 = 0"), "product": sources["product"].limit(5)}
    with monkeypatch.context() as broken:
        broken.setattr(warehouse.reports, "sales_by_month", lambda sales: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            warehouse.write_warehouse(fewer, root)
    assert rows(warehouse.stored_warehouse(spark, root)) == first
    second = rows(warehouse.write_warehouse(fewer, root))
    assert second == rows(warehouse.stored_warehouse(spark, root)) and second["fact_behavior"] != first["fact_behavior"]
    assert rows(warehouse.write_warehouse(sources, root)) == first
    assert {path.name for path in (tmp_path / "warehouse").iterdir()} == {"a", "b", "builds"}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_option_choices_give_the_same_dimensions(spark, tables, request):
    summary = read_table(spark, request.getfixturevalue(tables), "summary")
    choices = dimensions.option_choices(summary)
    for build in (dimensions.dim_alloy, dimensions.dim_diamond, dimensions.dim_pearl, dimensions.dim_stone,
                  dimensions.dim_shape, dimensions.dim_quality, dimensions.dim_collection):
        assert rows_of_spark(build(choices)) == rows_of_spark(build(summary))


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: disk.getAllFiles().mkString(" ").count("shuffle_")
    rows = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    assert rows.count() == 7
    before = shuffles()
    stored = cut_lineage(rows)
    assert shuffles() <= before
    assert sorted(stored.collect()) == sorted(rows.collect()) == sorted(rows.collect())
