"""License scans against looking at every block in plain Python."""

from __future__ import annotations

import random
import re

import pytest

from shopflow.llm.licenses import PHRASES, TEMPLATES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def every_block(text, templates, phrases, percent):
    """The result for one text."""
    words = words_of(text)
    starts = [(k, label) for phrase, label in phrases.items() for k in range(len(words))
              if words[k:k + len(phrase.split())] == phrase.split()]
    labels, score = {label for _, label in starts}, float(bool(starts))
    base = ",".join(sorted(labels))
    for template, label in templates.items():
        own = words_of(template)
        for k in range(0, max(1, len(words)), len(own)):
            shared = len(set(own) & set(words[k:k + 2 * len(own)]))
            if shared * 100 >= percent * len(set(own)):
                labels.add(label)
                score = max(score, shared / len(set(own)))
    places = [k for k, _ in starts]
    return len(words), len(places), min(places, default=None), max(places, default=None), base, ",".join(sorted(labels)), score


def made_up():
    """Texts that quote parts of the templates among other words, and odd ones."""
    rng = random.Random(4)
    vocabulary = sorted({word for text in TEMPLATES for word in words_of(text)}) + ["ring", "Gold", "été"] * 20
    texts = []
    for _ in range(300):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randrange(30))) for _ in range(3)]
        quoted = rng.choice(list(TEMPLATES) + list(PHRASES)).split()
        for _ in range(rng.randrange(4)):
            quoted[rng.randrange(len(quoted))] = rng.choice(["x", quoted[0]])
        texts.append(f"{parts[0]} {' '.join(quoted)}. {parts[1]}\n{rng.choice(list(PHRASES)).upper() if rng.random() < 0.2 else ''} {parts[2]}")
    return [*texts, None, "", "?!", "license", "the MIT\nLicense", "gold " * 30_000 + "MIT License"]


@pytest.mark.parametrize("percent", [90, 60])
def test_same_as_every_block(spark, percent):
    texts = made_up()
    table = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, labels string")
    got = {row.doc_id: tuple(row)[1:] for row in scan_licenses(table.repartition(3), percent=percent).collect()}
    assert got == {k: every_block(text, TEMPLATES, PHRASES, percent) for k, text in enumerate(texts)}
    assert len({row[5] for row in got.values()}) > 10


def test_notices(spark):
    texts = {
        "Released under the MIT License.": ("mit", "mit"),
        "This file: licensed under CC BY-NC 4.0": ("", "cc"),
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:": ("", "bsd"),
        "GNU Lesser General Public License": ("gpl", "gpl,lgpl"),
        "We limit the license of MIT and Apache helicopters": ("", ""),
    }
    table = spark.createDataFrame([(text,) for text in texts], "text string").selectExpr("text as doc_id", "text")
    assert {row.doc_id: (row.base_labels, row.labels) for row in scan_licenses(table).collect()} == texts


def test_odd_tables(spark):
    table = spark.createDataFrame([(None, "mit license"), (1, "a"), (1, "a")], "doc_id long, text string")
    assert sorted((row.doc_id or 0, row.n_words, row.n_base, row.score) for row in scan_licenses(table).collect()) == [
        (0, 2, 1, 1.0), (1, 1, 0, 0.0), (1, 1, 0, 0.0)]
    assert scan_licenses(table.limit(0)).collect() == []
    assert [row.labels for row in scan_licenses(table, templates={}).orderBy("doc_id").collect()] == ["mit", "", ""]
