"""License notices in documents, found by joining text blocks with templates.

A template matches a text block that holds at least nine tenths of its distinct
words. Blocks are runs of twice a template's length that start at every multiple
of it, so each passage as long as the template lies whole in one of them. The
join is exact but looks at few blocks:

- All words of the templates are ordered by the number of documents that hold
  them, rarest first. A matching block must hold one of the first words of the
  template, as the others alone are too few: its prefix.
- A block with fewer words of any template than must be shared is passed over.
- So is one where too few words follow the first shared one in either order.

Templates are few and travel with the tasks; documents are never shuffled. Beside
them, fixed phrases are found wherever their words stand next to each other.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.words import LETTERS_AND_DIGITS, Words, hash_words, text_chunks

# Share of a template's distinct words, in hundredths, that a block must hold.
PERCENT = 90

# Phrases that name a license, with its label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Sentences that licenses ask to be quoted in licensed works, with their labels.
TEMPLATES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License": "apache",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation": "gpl",
    "GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "This work is licensed under a Creative Commons license": "cc",
    "Licensed under CC BY": "cc",
}


@dataclass
class Template:
    """``words`` are places in the order of all template words, rarest first."""

    label: str
    words: np.ndarray
    length: int
    least: int

    def prefix(self) -> np.ndarray:
        return self.words[:len(self.words) - self.least + 1]


def hashed(text: str) -> np.ndarray:
    """The hashes of a text's words."""
    data = text.encode()
    return hash_words(np.array([0, len(data)]), np.frombuffer(data, dtype=np.uint8), LETTERS_AND_DIGITS).hashes


def share(template: Template, block: np.ndarray, first: int) -> float:
    """The part of the template's words that a block holds, 0 if it is too
    small. ``block`` has the places of its distinct words in rising order and
    ``first`` is the first that both have."""
    if len(block) < template.least:
        return 0.0
    left = min(len(template.words) - np.searchsorted(template.words, first), len(block) - np.searchsorted(block, first))
    if left < template.least:
        return 0.0
    shared = len(np.intersect1d(template.words, block, assume_unique=True))
    return shared / len(template.words) if shared >= template.least else 0.0


def matches(words: Words, place: np.ndarray, template: Template) -> Iterator[tuple[int, float]]:
    """The texts with a block that holds the template, and what part of it.
    ``place`` is each word's place in the order, or -1."""
    at = np.flatnonzero(np.isin(place, template.prefix()))
    text, inside = words.text[at], (at - words.first[words.text[at]]) // template.length
    # Each word lies in the block that starts before it and in the one before that.
    blocks = np.concatenate([np.stack([text, inside, place[at]]), np.stack([text, inside - 1, place[at]])[:, inside > 0]], axis=1)
    blocks = blocks[:, np.lexsort(blocks[::-1])]
    new = np.ones(blocks.shape[1], dtype=bool)
    new[1:] = (blocks[:2, 1:] != blocks[:2, :-1]).any(axis=0)
    for text, block, first in blocks[:, new].T.tolist():
        start = words.first[text] + block * template.length
        held = np.unique(place[start:min(start + 2 * template.length, words.first[text + 1])])
        if part := share(template, held[held >= 0], first):
            yield text, part


def phrase_starts(words: Words, phrase: np.ndarray) -> np.ndarray:
    """Where the phrase's words stand next to each other in a text."""
    n = max(0, len(words.hashes) - len(phrase) + 1)
    found = np.flatnonzero(words.hashes[:n] == phrase[0])
    for k, word in enumerate(phrase):
        found = found[words.hashes[found + k] == word]
    return found[words.text[found] == words.text[found + len(phrase) - 1]]


def _places(words: Words, order: np.ndarray, by_hash: np.ndarray) -> np.ndarray:
    """Each word's place in ``order``, -1 for others. ``by_hash`` sorts ``order``."""
    at = by_hash[np.minimum(np.searchsorted(order, words.hashes, sorter=by_hash), len(order) - 1)]
    return np.where(order[at] == words.hashes, at, -1)


def _holding(vocabulary: np.ndarray):
    """For each word of the vocabulary, how many of a task's texts hold it."""
    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, by_hash = np.zeros(len(vocabulary), dtype=np.int64), np.argsort(vocabulary)
        for batch in batches:
            for _, offsets, data in text_chunks(batch.column(0)):
                words = hash_words(offsets, data, LETTERS_AND_DIGITS)
                place = _places(words, vocabulary, by_hash)
                once = np.unique(words.text[place >= 0] * len(vocabulary) + place[place >= 0])
                total += np.bincount(once % len(vocabulary), minlength=len(vocabulary))
        yield pa.record_batch({"word": pa.array(np.arange(len(vocabulary)), pa.int32()), "n": total})
    return holding


def _scan(order: np.ndarray, templates: list[Template], phrases: list[tuple[np.ndarray, str]]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_hash = np.argsort(order)
        for batch in batches:
            for at, offsets, data in text_chunks(batch.column(1)):
                words = hash_words(offsets, data, LETTERS_AND_DIGITS)
                n = len(words)
                count, first, last = np.zeros(n, int), np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
                base, labels, score = [set() for _ in range(n)], [set() for _ in range(n)], np.zeros(n)
                for phrase, label in phrases:
                    found = phrase_starts(words, phrase)
                    text, start = words.text[found], found - words.first[words.text[found]]
                    np.add.at(count, text, 1)
                    np.minimum.at(first, text, start)
                    np.maximum.at(last, text, start)
                    score[text] = 1.0
                    for k in set(text.tolist()):
                        base[k].add(label)
                        labels[k].add(label)
                place = _places(words, order, by_hash)
                for template in templates:
                    for text, part in matches(words, place, template):
                        labels[text].add(template.label)
                        score[text] = max(score[text], part)
                yield pa.record_batch({
                    "id": batch.column(0).slice(at, n), "n_words": np.diff(words.first), "n_base": count,
                    "first_word": pa.array(first, mask=count == 0), "last_word": pa.array(last, mask=count == 0),
                    "base_labels": [",".join(sorted(x)) for x in base], "labels": [",".join(sorted(x)) for x in labels],
                    "score": score,
                })
    return scan


def scan_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: Mapping[str, str] = TEMPLATES,
                  phrases: Mapping[str, str] = PHRASES, percent: int = PERCENT) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (the words, from 0, at which the first and
    last of them start), ``base_labels`` (of phrases), ``labels`` (of templates
    too) and ``score``, the largest part of a matching template's words in one
    block, or 1 with a phrase.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased. NULL and empty texts have none. Labels are sorted and joined by
    commas, '' for none. Every row gives one, also if its id is NULL or repeated.
    ``templates`` and ``phrases`` map texts of at least one word to labels. Other
    columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    hashes = {text: hashed(text) for text in templates}
    vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *hashes.values()]))
    counts = np.zeros(len(vocabulary), dtype=np.int64)
    held = texts.select("text").mapInArrow(_holding(vocabulary), "word int, n long").groupBy("word").agg(F.sum("n").alias("n"))
    for row in held.collect():  # one for each word of the templates
        counts[row.word] = row.n
    order = vocabulary[np.lexsort((vocabulary, counts))]
    ordered = []
    for text, label in templates.items():
        own = np.flatnonzero(np.isin(order, hashes[text]))
        ordered.append(Template(label, own, len(hashes[text]), -(-len(own) * percent // 100)))
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(
        _scan(order, ordered, [(hashed(text), label) for text, label in phrases.items()]),
        f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
    return found.withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all ``documents``."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
