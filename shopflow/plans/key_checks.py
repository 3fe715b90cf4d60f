"""Whether the keys of the fact tables find their dimension rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NAMES = ["fact", "key_column"]


def check_keys(facts: dict[str, DataFrame], dimensions: dict[tuple[str, str], tuple[DataFrame, str]]) -> DataFrame:
    """For each fact and key column, the number of fact rows, of those whose key
    no dimension row has, and of those whose key several have.

    ``dimensions`` maps a fact's name and key column to the dimension and its
    column. Keys are counted before the join, so a frequent key is one row.
    """
    keys = []
    for fact, rows in facts.items():
        columns = [column for name, column in dimensions if name == fact]
        pairs = F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).cast("string").alias("key")) for c in columns])
        keys.append(rows.select(F.lit(fact).alias("fact"), F.inline(pairs)))
    used = reduce(DataFrame.unionByName, keys).groupBy(*NAMES, "key").agg(F.count(F.lit(1)).alias("rows"))
    known = reduce(DataFrame.unionByName, [
        rows.select(F.lit(fact).alias("fact"), F.lit(column).alias("key_column"), F.col(key).cast("string").alias("key"))
        for (fact, column), (rows, key) in dimensions.items()
    ]).groupBy(*NAMES, "key").agg(F.count(F.lit(1)).alias("matches"))
    counts = used.join(known, [*NAMES, "key"], "left").groupBy(*NAMES).agg(
        F.sum("rows").alias("fact_rows"),
        F.sum(F.when(F.col("matches").isNull(), F.col("rows"))).alias("unmatched_rows"),
        F.sum(F.when(F.col("matches") > 1, F.col("rows"))).alias("multiplied_rows"),
    )
    names = used.sparkSession.createDataFrame(list(dimensions), "fact string, key_column string")
    return names.join(counts, NAMES, "left").na.fill(0)
