"""Groups of equal texts against a dictionary of whole texts."""

from __future__ import annotations

import hashlib
import random
import re

from shopflow.llm import exact_duplicates
from shopflow.llm.exact_duplicates import exact_duplicates as find


def expected(rows: list[tuple]) -> dict:
    text = {i: re.sub("[\x20\x09-\x0d]+", " ", t or "") for i, t in rows}
    groups = {}
    for i, t in text.items():
        groups.setdefault(t, []).append(i)
    return {i: (min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
            for i, t in text.items()}


def test_same_as_grouping_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "BLOCK_CHARACTERS", 8)
    monkeypatch.setattr(exact_duplicates.blocks_of, "__defaults__", (8,))
    rng = random.Random(1)
    texts = [None, "", " ", "\t\n", "a", "a\n", "é" * 8, "é" * 16, "é" * 17, "b" * 24, "b" * 32, "b" * 25]
    texts += ["".join(rng.choice("ab \n") for _ in range(rng.choice([3, 9, 20, 70]))) for _ in range(60)]
    texts += [t and t.replace(" ", "\x0b ") for t in rng.sample(texts, 40)]
    rows = list(enumerate(texts, -5))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, name string, row int")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in find(docs).collect()}
    assert got == expected(rows)


def test_no_rows_missing_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert find(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "c"), (7, "b")]
    got = find(spark.createDataFrame(rows, schema)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in got) == [
        ("1", "1", 2, True), ("1", "1", 3, False), ("1", "1", 3, True), ("7", "1", 2, False),
        ("None", "1", 3, False), ("None", "None", 1, True)]


def test_python_free_plan(spark):
    plan = find(spark.createDataFrame([(1, "a")], "doc_id long, text string"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
