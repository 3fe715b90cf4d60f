"""Exact ranked search of many texts in all documents, through ball trees.

A document is a sparse vector over the terms of the queries, which grows with how
often it holds a term and shrinks with its length; a query is a vector of term
weights, and a document's score is the inner product of the two. Each task builds
ball trees over its documents: every node has a centre and, for each group of terms
that stand in the same query, a radius. No document below it can score more than
the query's product with the centre plus, for each group, the query's length in
it times the radius. Nodes are opened from the highest bound
down, for all queries at once, and a node is passed over by each query that has
enough documents above its bound. Leaves are scored in whole numbers. Bounds are
rounded up, so the result is that of scoring every document.

Only the best of each task are shuffled. Queries are taken in blocks of bounded
size, and for each block the documents are read once.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.words import LETTERS_AND_DIGITS, hash_words, text_chunks
from shopflow.session import cut_lineage

TOP = 10
# Queries searched for at once, and bytes of their texts.
BLOCK_QUERIES, BLOCK_BYTES = 512, 1 << 16
# Numbers in the matrix of one tree's documents, and documents of a leaf.
TREE_CELLS = 1 << 22
LEAF_ROWS = 64
# A term's value in a document stays below this.
MOST_VALUE = 10**6
# Share by which bounds may be off through rounding, with room to spare.
ROUNDING = 1e-9
# Parts that an item's best documents are ranked in before they meet.
PARTS = 64


@dataclass
class Tree:
    """Nodes of a ball tree. The documents of node ``k`` are ``points[first[k]:
    last[k]]``, its radii are those of the groups of columns that start at
    ``groups``, and ``children[k]`` is the first of two, or 0 for a leaf."""

    points: np.ndarray
    ids: np.ndarray
    groups: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    first: list[int]
    last: list[int]
    children: list[int]


def ball_tree(points: np.ndarray, ids: np.ndarray, groups: np.ndarray, leaf_rows: int = LEAF_ROWS) -> Tree:
    """Halves the documents again and again along the line between two that lie
    far apart, until few or only equal ones are left."""
    points, ids = points.copy(), ids.copy()
    first, last, children, centres, radii = [0], [len(points)], [], [], []
    while (node := len(children)) < len(first):
        a, b = first[node], last[node]
        own, centre = points[a:b], points[a:b].mean(axis=0)
        apart = np.add.reduceat((own - centre) ** 2, groups, axis=1)
        centres.append(centre)
        radii.append(np.sqrt(apart.max(axis=0)))
        if b - a <= leaf_rows or (own == own[0]).all():
            children.append(0)
            continue
        far = own[apart.sum(axis=1).argmax()]
        farther = own[((own**2).sum(axis=1) - 2 * (own @ far)).argmax()]
        order = np.argsort(own @ (farther - far), kind="stable")
        points[a:b], ids[a:b] = own[order], ids[a:b][order]
        middle = (a + b) // 2
        children.append(len(first))
        first += [a, middle]
        last += [middle, b]
    return Tree(points, ids, groups, np.array(centres), np.array(radii), first, last, children)


class Best:
    """For each query the best documents so far: highest score, then least id."""

    def __init__(self, queries: int, top: int):
        self.scores = np.zeros((queries, top), dtype=np.int64)
        self.ids = np.full((queries, top), np.iinfo(np.int64).max)

    def needed(self) -> np.ndarray:
        """The least score that can still change each query's list."""
        return np.maximum(self.scores[:, -1], 1)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        better = scores.max(axis=1) >= self.needed()[queries]
        queries, scores = queries[better], scores[better]
        scores = np.concatenate([self.scores[queries], scores], axis=1)
        ids = np.concatenate([self.ids[queries], np.broadcast_to(ids, (len(queries), len(ids)))], axis=1)
        order = np.lexsort((ids, -scores), axis=-1)[:, :self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, order, axis=1)
        self.ids[queries] = np.take_along_axis(ids, order, axis=1)


def search_tree(tree: Tree, weights: np.ndarray, best: Best) -> int:
    """Adds the tree's documents to ``best`` and returns how many pairs of a
    query and a document were scored. ``weights`` has a row for each query."""
    # Whole numbers below 2**53 are exact as floating point, and much faster.
    exact = np.float64 if weights.sum(axis=1).max() * MOST_VALUE < 2**53 else np.int64
    lengths = np.sqrt(np.add.reduceat(weights**2, tree.groups, axis=1))
    bounds = weights @ tree.centres.T + lengths @ tree.radii.T
    bounds = bounds * (1 + ROUNDING) + 1
    queue, scored = [(-bounds[:, 0].max(), 0)], 0
    while queue:
        _, node = heapq.heappop(queue)
        interested = np.flatnonzero(bounds[:, node] >= best.needed())
        if not len(interested):
            continue
        if child := tree.children[node]:
            for k in (child, child + 1):
                heapq.heappush(queue, (-bounds[interested, k].max(), k))
            continue
        rows = slice(tree.first[node], tree.last[node])
        scores = weights[interested].astype(exact) @ tree.points[rows].astype(exact).T
        best.add(interested, scores.astype(np.int64), tree.ids[rows])
        scored += scores.size
    return scored


def counted_terms(terms: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each text its number of terms and, of those in ``terms`` (sorted
    hashes), the places there and how often it holds each."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, offsets, data in text_chunks(batch.column(1)):
                words = hash_words(offsets, data, LETTERS_AND_DIGITS)
                place = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
                known = terms[place] == words.hashes
                pairs, times = np.unique(words.text[known] * len(terms) + place[known], return_counts=True)
                bounds = np.searchsorted(pairs, np.arange(len(words) + 1) * len(terms)).astype(np.int32)
                yield pa.record_batch({
                    "id": batch.column(0).slice(at, len(words)), "n": np.diff(words.first),
                    "terms": pa.ListArray.from_arrays(bounds, (pairs % len(terms)).astype(np.int32)),
                    "times": pa.ListArray.from_arrays(bounds, times.astype(np.int32)),
                })
    return counted


def best_of_task(weights: np.ndarray, documents: int, all_terms: int,
                 top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best documents of a task for each query, from counted terms."""
    # A term belongs to the first query that holds it.
    owner = (weights > 0).argmax(axis=0)
    order = np.argsort(owner, kind="stable")
    weights, groups = weights[:, order], np.unique(owner[order], return_index=True)[1]
    column = np.argsort(order)
    rows_of_tree = max(LEAF_ROWS, TREE_CELLS // weights.shape[1])

    def best_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(weights), top)
        for batch in batches:
            for at in range(0, len(batch), rows_of_tree):
                part = batch.slice(at, rows_of_tree)
                terms, times = part.column(2), part.column(3).flatten().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(len(part)), terms.value_lengths().to_numpy())
                length = 25 + 75 * part.column(1).to_numpy() * documents // all_terms
                points = np.zeros((len(part), weights.shape[1]))
                points[row, column[terms.flatten().to_numpy()]] = 1000 * MOST_VALUE * times // (1000 * times + 8 * length[row])
                search_tree(ball_tree(points, part.column(0).to_numpy(), groups), weights, best)
        query, place = np.nonzero(best.scores)
        yield pa.record_batch({"query": pa.array(query, pa.int32()), "doc_id": best.ids[query, place],
                               "score": best.scores[query, place]})
    return best_documents


def _ranked(found: DataFrame, top: int, *within) -> DataFrame:
    order = Window.partitionBy(*within).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search_block(texts: DataFrame, queries: list[str], top: int) -> DataFrame | None:
    """The best documents of ``texts`` (``id``, ``text``) for a few queries, which
    are numbered by their place. None if no document can match."""
    _, offsets, data = next(text_chunks(pa.array(queries, pa.large_string()), sum(map(len, queries)) * 4 + 1))
    words = hash_words(offsets, data, LETTERS_AND_DIGITS)
    terms, term = np.unique(words.hashes, return_inverse=True)
    if not len(terms):
        return None
    counted = cut_lineage(texts.mapInArrow(counted_terms(terms), "id long, n long, terms array<int>, times array<int>"))
    documents, all_terms = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not documents:
        return None
    holding = np.zeros(len(terms), dtype=np.int64)
    # One row at most for each term of the queries.
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect():
        holding[row.term] = row.n
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()]
    weights = np.zeros((len(queries), len(terms)))
    np.add.at(weights, (words.text, term), np.array(weight)[term])
    found = counted.where("size(terms) > 0").mapInArrow(
        best_of_task(weights, documents, all_terms, top), "query int, doc_id long, score long")
    return _ranked(_ranked(found, top, "query", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))), top, "query")


def search(documents: DataFrame, queries: DataFrame, id_col: str = "doc_id", query_col: str = "item_id",
           text_col: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` documents for each query: its id, ``rank`` (from 1),
    ``doc_id`` and ``score``. Of equal scores the lesser id comes first, and
    documents that share no term with a query aren't returned for it.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased. NULL texts have none. Queries that repeat an id count as one
    with all their different texts. Documents without an id are left out, and
    those that repeat one are ranked each for itself. Other columns are ignored.
    """
    spark = queries.sparkSession
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    items = queries.select(F.col(query_col).alias("item"), F.col(text_col).alias("text")).where("text is not null")
    items = items.groupBy("item").agg(F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text"))
    number, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = math.ceil(max(number / BLOCK_QUERIES, size / BLOCK_BYTES))
    kind = items.schema["item"].dataType.simpleString()
    results = [spark.createDataFrame([], f"{query_col} {kind}, rank int, doc_id long, score long")]
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        found = search_block(texts, [row.text for row in rows], top) if rows else None
        if found is not None:
            ids = spark.createDataFrame([(k, row["item"]) for k, row in enumerate(rows)], f"query int, {query_col} {kind}")
            results.append(found.join(ids, "query").select(query_col, "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, results)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten ``documents`` that match each ``benchmark`` item best."""
    return search(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
