"""Profiling nested event documents: which field paths occur, with which JSON
types, how many nulls and how many distinct values.

Paths join keys with ``.`` from the top level. An object emits nothing itself;
its members are walked, so an empty object leaves no trace. A list emits one
``list`` occurrence; its object items are walked under the list's own path and
its other items (nulls, scalars, nested lists) are list items. Types and value
texts are those of Python's ``json`` module (``str``, ``int``, ``float``,
``bool``, ``NoneType``, ``list``; ``True``, ``1.5``, ``[2]``), which is how the
shop's profile has always been reported.

Where value texts are wanted, documents are read in ``mapInPandas`` over Arrow
batches, as they must be printed like Python does. Types and nulls alone are
counted on VARIANT values, without Python. Every count is a Spark aggregate whose
partial stage runs before the shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.session import cut_lineage
from shopflow.sources.event_log import accept_repeated_keys, parse_spelled

TYPE_NAMES = ["str", "int", "float", "bool", "NoneType", "list"]
# Text whose occurrences are held at once, which take some fifty times as much memory.
READ_CHARS = 1 << 19
OCCURRENCE_SCHEMA = "line_id bigint, field string, type string, value string, in_list boolean"


class Members(list):
    """What a parsed object holds, at any depth: for each field or list item the
    keys that lead to it, its type, its text and whether it is a list item. The
    parser builds inner objects first, so each one only adds its own keys."""

    def __init__(self, pairs: list[tuple]):
        self.plain = dict(pairs)  # of repeated keys the last counts
        super().__init__(((key, *keys), *rest) for key, value in self.plain.items() for keys, *rest in members(value))

    def __repr__(self) -> str:
        return repr(self.plain)


def members(value) -> Iterable[tuple]:
    """What a field with this value stands for, itself included."""
    if isinstance(value, Members):
        return value
    if isinstance(value, list):
        items = [members(x) if isinstance(x, Members) else [plain(x, True)] for x in value]
        return [((), "list", None, False), *chain.from_iterable(items)]
    return [plain(value, False)]


def plain(value, in_list: bool) -> tuple:
    # Half of a surrogate pair can't be stored as text and is spelled out.
    text = None if value is None else str(value).encode("utf-8", "backslashreplace").decode()
    return (), type(value).__name__, text, in_list


def _read_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    spelled = lambda keys: ".".join(keys).encode("utf-8", "backslashreplace").decode()
    columns = ["line_id", "field", "type", "value", "in_list"]
    for batch in batches:
        rows, size = [], 0
        for line_id, text in zip(batch["line_id"], batch["json"]):
            rows += [(line_id, spelled(keys), *rest) for keys, *rest in json.loads(text, object_pairs_hook=Members)]
            size += len(text)
            if size >= READ_CHARS:
                yield pd.DataFrame(rows, columns=columns)
                rows, size = [], 0
        yield pd.DataFrame(rows, columns=columns)


def flatten_paths(docs: DataFrame, json_col: str = "json") -> DataFrame:
    """One row per field-path occurrence and per list item of each document.

    ``docs`` holds ``line_id`` and the document's JSON text in ``json_col``.
    """
    return docs.select("line_id", F.col(json_col).alias("json")).mapInPandas(_read_batches, OCCURRENCE_SCHEMA)


# Ship this module to Python workers by value, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["members"]))


# Levels of nesting that are first looked into; doubled until none is left.
LEVELS = 6
DEEPER = "deeper"


def _inside(holder: Column) -> Column:
    """What an object or list holds, as ``field``, ``type``, ``in_list`` and, where that
    holds more, its ``value``; a list itself comes first. Steps are lambdas of their
    own, as a value used twice in one is worked out twice."""
    def read(field: Column, value: Column) -> Column:
        return F.struct(field.alias("field"), value.alias("value"), F.schema_of_variant(value).alias("kind"))

    def row(field: Column, kind: Column, in_list: bool, value: Column) -> Column:
        return F.struct(field.alias("field"), kind.alias("type"), F.lit(in_list).alias("in_list"), value.alias("value"))

    def found(in_list: bool):
        def one(x: Column) -> Column:
            text = F.try_variant_get(x["value"], "$", "string")
            spelled = F.when(F.substring(text, 33, 2**31 - 1).rlike("[.eE]"), "float").otherwise("int")
            is_list = F.startswith(x["kind"], F.lit("ARRAY"))
            inner = F.startswith(x["kind"], F.lit("OBJECT")) | (is_list & F.lit(not in_list))
            kind = (F.when(x["kind"] == "STRING", F.when(F.startswith(text, F.col("_mark")), spelled).otherwise("str"))
                    .when(x["kind"] == "BIGINT", "int").when(x["kind"] == "VOID", "NoneType").when(x["kind"] == "BOOLEAN", "bool")
                    .when(inner, None).when(is_list, "list").otherwise("float"))
            return row(x["field"], kind, in_list, F.when(inner, x["value"]))
        return one

    field, value = holder["field"], holder["value"]
    members = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
    members = F.transform(F.transform(members, lambda e: read(F.concat_ws(".", field, e["key"]), e["value"])), found(False))
    items = F.transform(F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda x: read(field, x)), found(True))
    itself = row(field, F.lit("list"), False, F.lit(None).cast("variant"))
    return F.coalesce(members, F.concat(F.array(itself), items))


def count_types(docs: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``field``, ``type``, ``in_list`` and how often they occur together: what counting
    ``flatten_paths`` gives, without reading values. ``docs`` holds the parsed ``doc``
    and the source ``line``.

    Each level opens the objects and lists found on the one before, within the
    document's row. The counts are stored; documents nested deeper than ``levels``
    are counted again with twice as many.
    """
    accept_repeated_keys(docs)
    # A VARIANT doesn't tell whole fractions of 19 digits and more from integers.
    long = F.col("line").rlike("[0-9]{19}")
    value = F.when(long, parse_spelled(F.col("line"))).otherwise(F.col("doc"))
    whole = F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("type"), value.alias("value"))
    rows = docs.select(F.when(long, F.md5("line")).alias("_mark"), F.array(whole).alias("_level_0"))
    for level in range(levels):
        holders = F.filter(f"_level_{level}", lambda x: x["type"].isNull())
        rows = rows.withColumn(f"_level_{level + 1}", F.flatten(F.transform(holders, _inside)))
    named = lambda x: F.struct(x["field"].alias("field"), F.coalesce(x["type"], F.lit(DEEPER)).alias("type"), x["in_list"].alias("in_list"))
    ready = [F.filter(f"_level_{level}", lambda x: x["type"].isNotNull()) for level in range(1, levels)]
    found = rows.select(F.inline(F.transform(F.concat(*ready, F.col(f"_level_{levels}")), named)))
    counted = cut_lineage(found.groupBy("field", "type", "in_list").agg(F.count(F.lit(1)).alias("n")))
    return counted if counted.where(F.col("type") == DEEPER).isEmpty() else count_types(docs, 2 * levels)


def profile_types(counts: DataFrame) -> DataFrame:
    """Occurrences per path and type, from ``count_types``; list items are not
    counted."""
    return counts.where(~F.col("in_list")).select("field", "type", "n")


def profile_nulls(counts: DataFrame) -> DataFrame:
    """Explicit nulls per path, from ``count_types``, null list items included;
    paths without nulls have no row."""
    return counts.where(F.col("type") == "NoneType").groupBy("field").agg(F.sum("n").alias("null_count"))


def _distinct_texts(paths: DataFrame) -> DataFrame:
    """The texts compared by the distinct count: a scalar occurrence's text
    (null as ``None``) and a non-null list item's text."""
    occurrence = ~F.col("in_list") & (F.col("type") != "list")
    item = F.col("in_list") & (F.col("type") != "NoneType")
    return paths.where(occurrence | item).select(
        "field", F.coalesce(F.col("value"), F.lit("None")).alias("value"))


def profile_distinct(paths: DataFrame) -> DataFrame:
    """Exact number of distinct value texts per path, so 1 and '1' are one
    value."""
    return _distinct_texts(paths).groupBy("field").agg(F.count_distinct("value").alias("distinct_count"))


def approx_profile_distinct(paths: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct value texts per path from mergeable HLL sketches.

    With ``lg_config_k=14`` the relative error is about 0.8%, and below a few
    thousand values the sketch still holds every value's hash, so small counts
    come out exact. Sketches merge across tasks, so no path's values are ever
    gathered in one place.
    """
    # The sketch skips empty strings, so every text gets a one-character prefix.
    texts = _distinct_texts(paths).select("field", F.concat(F.lit("v"), F.col("value")).alias("value"))
    sketches = texts.groupBy("field").agg(F.hll_sketch_agg("value", lg_config_k).alias("sketch"))
    return sketches.select("field", F.round(F.hll_sketch_estimate("sketch"), 0).cast("double")
                           .alias("distinct_estimate"))


def profile_type_consistency(counts: DataFrame) -> DataFrame:
    """Path x type occurrence matrix, from ``count_types``, zero-filled, one column
    per type."""
    return profile_types(counts).groupBy("field").agg(
        *[F.coalesce(F.sum(F.when(F.col("type") == t, F.col("n"))), F.lit(0)).alias(t) for t in TYPE_NAMES])


def profile_report(paths: DataFrame) -> DataFrame:
    """Type counts, null count and distinct count per path in one table.

    ``Schema_<type>`` and ``Type_<type>`` both hold the occurrence counts (0
    when absent); ``null_count`` and ``distinct_count`` stay NULL, not 0, for a
    path without nulls or without scalar values. One aggregate by path computes
    all of it, with the distinct count as a second, shuffled aggregate joined
    back by path.
    """
    occurrence = ~F.col("in_list")
    counts = paths.groupBy("field").agg(
        *[F.count_if(occurrence & (F.col("type") == t)).alias(f"Schema_{t}") for t in TYPE_NAMES],
        F.nullif(F.count_if(F.col("type") == "NoneType"), F.lit(0)).alias("null_count"),
    )
    distinct = profile_distinct(paths)
    report = counts.join(distinct, "field", "left")
    return report.select(
        "field",
        *[F.col(f"Schema_{t}").cast("bigint").alias(f"Schema_{t}") for t in TYPE_NAMES],
        F.col("null_count").cast("bigint").alias("null_count"),
        F.col("distinct_count").cast("bigint").alias("distinct_count"),
        *[F.col(f"Schema_{t}").cast("bigint").alias(f"Type_{t}") for t in TYPE_NAMES],
    )


def export_profile(paths: DataFrame, folder: str) -> DataFrame:
    """Write the four metric tables as CSV with headers, and the combined
    report as CSV and as tab-separated text, each replacing earlier output.
    Missing counts are written blank. Returns the combined report."""
    counts = cut_lineage(paths.groupBy("field", "type", "in_list").agg(F.count(F.lit(1)).alias("n")))
    profile_types(counts).write.mode("overwrite").option("header", True).csv(f"{folder}/types")
    profile_nulls(counts).withColumnRenamed("null_count", "Null Count").write.mode("overwrite") \
        .option("header", True).csv(f"{folder}/null_counts")
    profile_distinct(paths).withColumnRenamed("distinct_count", "Distinct Count").write.mode("overwrite") \
        .option("header", True).csv(f"{folder}/distinct_counts")
    profile_type_consistency(counts).write.mode("overwrite").option("header", True).csv(f"{folder}/type_consistency")
    report = profile_report(paths)
    headed = report.withColumnRenamed("null_count", "Null Count").withColumnRenamed("distinct_count", "Distinct Count")
    headed.write.mode("overwrite").option("header", True).csv(f"{folder}/report_csv")
    headed.write.mode("overwrite").option("header", True).option("sep", "\t").csv(f"{folder}/report_tsv")
    return report
