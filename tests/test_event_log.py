"""The event-log jobs against a plain-Python reference, line by line."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from shopflow import jobs
from shopflow.operators import cleaning
from shopflow.plans import cleaning_job
from shopflow.session import cut_lineage
from shopflow.sources import event_log
from tests import reference_cleaning as ref

STEPS = {
    "read_event_lines": lambda d: d,
    "drop_id_field": ref.drop_id,
    "stringify_utm_fields": ref.stringify,
    "coerce_int_fields": ref.coerce,
    "normalize_local_time": ref.local_time,
    "normalize_cart_options": ref.cart_options,
    "wrap_event_options": ref.wrap_options,
}


def _lines(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/event_lines.parquet").collect()


def _numbers_as_values(v):
    """JSON values compare numerically: 3.0 and 3 are the same value."""
    if isinstance(v, dict):
        return {k: _numbers_as_values(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_numbers_as_values(x) for x in v]
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def _canon(v):
    return json.dumps(_numbers_as_values(v), sort_keys=True, ensure_ascii=False)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(STEPS))
def test_document_steps(spark, name, tables, request):
    tables_dir = request.getfixturevalue(tables)
    want = {}
    for r in _lines(spark, tables_dir):
        status, value = ref.parse(r.line)
        if status == "kept":
            want[r.line_id] = _canon(STEPS[name](value))
    got = {r.line_id: _canon(json.loads(r.doc)) for r in getattr(jobs, name)(spark, tables_dir).collect()}
    assert set(got) == set(want)
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, f"{len(bad)} differ, e.g. {bad[:1]}: {got[bad[0]]} != {want[bad[0]]}"


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_counts_and_rejects(spark, tables, request):
    tables_dir = request.getfixturevalue(tables)
    statuses = {r.line_id: ref.parse(r.line)[0] for r in _lines(spark, tables_dir)}
    counts = jobs.ingest_counts(spark, tables_dir).collect()[0]
    assert counts.total_records == len(statuses)
    assert counts.kept_records == sum(s == "kept" for s in statuses.values())
    assert counts.blank_records == sum(s == "blank" for s in statuses.values())
    assert counts.total_records == counts.kept_records + counts.blank_records + counts.rejected_records
    rejected = {r.line_id: r.reason for r in jobs.rejected_event_lines(spark, tables_dir).collect()}
    assert rejected == {k: s for k, s in statuses.items() if s in ("malformed", "not_object")}


def test_made_up_lines(spark):
    # Made-up lines for the test: trailing text, NaN, repeated objects, bare values.
    lines = ['{"a":1}', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1}]', '{"a":1}}', '{"a":1}, 2', '{"a":NaN}',
             '[1,2]', '"x"', 'null', '{"a":', '  {"a":1}  ', '', ' \t ', '{a:1}', '5']
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    got = {r.line_id: r.status for r in event_log.classify_lines(df).collect()}
    assert got == {i: ref.parse(line)[0] for i, line in enumerate(lines)}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_clean_event_log_typed(spark, tables, request):
    tables_dir = request.getfixturevalue(tables)
    cleaned = {}
    for r in _lines(spark, tables_dir):
        status, value = ref.parse(r.line)
        if status == "kept":
            cleaned[r.line_id] = ref.clean(value)
    got = {r.line_id: r for r in jobs.clean_event_log(spark, tables_dir).collect()}
    assert set(got) == set(cleaned)
    for line_id, doc in cleaned.items():
        row = got[line_id]
        assert row.order_id == (doc.get("order_id") if isinstance(doc.get("order_id"), int) else None)
        assert row.utm_source == (doc.get("utm_source") if isinstance(doc.get("utm_source"), str)
                                  else (None if "utm_source" not in doc else row.utm_source))
        opts = doc["option"]
        assert len(row.option) == len(opts)
        for got_opt, want_opt in zip(row.option, opts):
            assert (got_opt is None) == (not isinstance(want_opt, dict))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_export_round_trip(spark, tables, request):
    tables_dir = request.getfixturevalue(tables)
    want = {}
    for r in _lines(spark, tables_dir):
        status, value = ref.parse(r.line)
        if status == "kept":
            want[r.line_id] = _canon(ref.clean(value))
    got = {r.line_id: _canon(json.loads(r.json)) for r in jobs.export_summary_jsonl(spark, tables_dir).collect()}
    assert got == want


def test_log_files_round_trip(spark, sf001):
    import tempfile

    folder = tempfile.mkdtemp(prefix="raw-log-")
    lines = spark.read.parquet(f"{sf001}/event_lines.parquet").orderBy("line_id")
    # Lines holding a line break cannot survive a text file; the log has none.
    assert lines.where("line like '%\\n%'").count() == 0
    lines.select("line").coalesce(1).write.mode("overwrite").text(folder)
    from_files = event_log.read_log_files(spark, folder)
    want = event_log.ingest_counts(lines).collect()[0]
    got = event_log.ingest_counts(from_files).collect()[0]
    assert got == want


def test_campaign_fields_spelled_as_python(spark):
    # Made-up documents for the test.
    docs = ['{"utm_source": 1.0, "utm_medium": 2.5}', '{"utm_source": 7, "utm_medium": true}',
            '{"utm_source": null, "utm_medium": [1, "a"]}', '{"utm_source": {"a": 1}}', '{"x": 1}',
            '{"utm_source": 12345678901234567890123}']
    spelled = {'{"utm_source": 1.50, "utm_medium": 1e2}': {"utm_source": "1.50", "utm_medium": "1e2"},
               ' {"x\\"1.5": 2.0, "utm_source": [1.0, "2.50", {"a\\\\": -0.0}, []], "utm_source ": 1.50}':
                   {'x"1.5': 2, "utm_source": '[1.0,"2.50",{"a\\\\":-0.0},[]]', "utm_source ": 1.5},
               '{"utm_medium": 1.10, "utm_medium": 2.5E-3, "y": [3.0]}': {"utm_medium": "2.5E-3", "y": [3]}}
    df = spark.createDataFrame(list(enumerate([*docs, *spelled])), "line_id bigint, line string")
    texts = cleaning.stringify_fields(event_log.read_event_lines(df, with_text=True))
    got = {r.line_id: json.loads(r.doc) for r in jobs._doc_text(texts).collect()}
    want = dict(enumerate([*[ref.stringify(json.loads(d)) for d in docs], *spelled.values()]))
    assert got == want
    again = {r.line_id: json.loads(r.doc) for r in jobs._doc_text(cleaning.stringify_fields(texts)).collect()}
    assert again == want


def test_export_returns_what_the_files_hold(spark, tmp_path):
    """Made-up lines, two of them equal. One written line is taken out of its file."""
    lines = ['{"a": 1}', '{"a": 2}', '{"a": 2}', "", '{"a": 3}', "x"]
    table = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string").coalesce(2)
    path = tmp_path / "out"
    assert {r.line_id for r in cleaning_job.export_jsonl(table, str(path)).collect()} == {0, 1, 2, 4}
    docs = cut_lineage(spark.read.text(str(path)).select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("json")).coalesce(1))
    docs.select("json").write.text(str(tmp_path / "more"))
    [part] = (tmp_path / "more").glob("part-*")
    kept = part.read_text().splitlines()
    kept.remove('{"a":2,"option":[]}')
    (tmp_path / "less").mkdir()
    (tmp_path / "less" / part.name).write_text("\n".join(kept) + "\n")
    found = cleaning_job.written_documents(docs, str(tmp_path / "less")).collect()
    assert sorted(r.json for r in found) == sorted(kept) and len({r.line_id for r in found}) == 3


def test_text_after_a_value_and_repeated_keys(spark):
    # Lines made up to close the list that the parser wraps around them.
    lines = ['{"a":1},5]', '{"a":1}]', '{"a":1},0', '{"a":1,"a":2}', '{"b":{"c":1,"c":[3]}}']
    table = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    kept = event_log.read_event_lines(table).selectExpr("line_id", "to_json(doc) doc").collect()
    assert {r.line_id: r.doc for r in kept} == {3: '{"a":2}', 4: '{"b":{"c":[3]}}'}
    assert {r.reason for r in event_log.rejected_event_lines(table).collect()} == {"malformed"}
