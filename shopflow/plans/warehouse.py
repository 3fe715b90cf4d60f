"""Writing the warehouse: a full rebuild of every table, made visible at once.

A rebuild writes to one of two folders, the one that isn't in use, and then adds a
line to a log of builds. Readers take the folder of the last line, so they see all
tables of one build, and a rebuild that is stopped half-way changes nothing for
them. Storage holds two builds at most. One rebuild runs at a time, and a reader has
until the one after the next to finish.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.money import dollars, money_from_double, sum_money
from shopflow.plans import dimensions, facts, reports
from shopflow.sources.sinks import write_table

TRANSFORM_TABLES = [
    "dim_alloy", "dim_category", "dim_collection", "dim_diamond", "dim_location", "dim_pearl", "dim_product",
    "dim_quality", "dim_shape", "dim_stone", "dim_timestamp", "fact_behavior", "fact_checkout_success",
]
REPORT_TABLES = ["rp_sale_by_category", "rp_sale_by_country", "rp_sale_by_product", "rp_sale_by_time"]


FOLDERS = ["a", "b"]
BUILDS_SCHEMA = "number bigint, folder string"


def _last_build(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """Number and folder of the build in use."""
    spark.createDataFrame([], BUILDS_SCHEMA).write.mode("ignore").parquet(f"{root}/builds")
    row = spark.read.schema(BUILDS_SCHEMA).parquet(f"{root}/builds").orderBy(F.desc("number")).first()
    return row and (row.number, row.folder)


def stored_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The seventeen tables of the last finished build by name; none before the
    first."""
    build = _last_build(spark, root)
    layers = {"transform": TRANSFORM_TABLES, "report": REPORT_TABLES} if build else {}
    return {name: spark.read.parquet(f"{root}/{build[1]}/{layer}/{name}") for layer, names in layers.items() for name in names}


def write_warehouse(sources: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Rebuild all tables below ``root`` and return them by name. They replace those of
    the last build all at once, when the last of them is written."""
    spark = sources["summary"].sparkSession
    number, folder = _last_build(spark, root) or (0, FOLDERS[-1])
    unused = next(name for name in FOLDERS if name != folder)
    _write_tables(sources, f"{root}/{unused}")
    # One row is one file, which is moved into place at once: this is the switch.
    spark.createDataFrame([(number + 1, unused)], BUILDS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/builds")
    return stored_warehouse(spark, root)


def _write_tables(sources: dict[str, DataFrame], root: str) -> None:
    """Thirteen transform tables under ``{root}/transform`` and four reports under
    ``{root}/report``.

    Dimensions and facts are written first; reports then read the written
    fact and dimensions, so the fact is computed once for all four reports.
    The option dimensions read the distinct choices of options, stored first,
    instead of all events.
    """
    summary, product = sources["summary"], sources["product"]
    location, rates = sources["location"], sources["currency_exchange"]
    choices = write_table(dimensions.option_choices(summary), f"{root}/transform/_option_choices")
    built = {
        "dim_alloy": dimensions.dim_alloy(choices),
        "dim_category": dimensions.dim_category(product),
        "dim_collection": dimensions.dim_collection(choices),
        "dim_diamond": dimensions.dim_diamond(choices),
        "dim_location": dimensions.dim_location(location),
        "dim_pearl": dimensions.dim_pearl(choices),
        "dim_product": dimensions.dim_product(summary, product),
        "dim_quality": dimensions.dim_quality(choices),
        "dim_shape": dimensions.dim_shape(choices),
        "dim_stone": dimensions.dim_stone(choices),
        "dim_timestamp": dimensions.dim_timestamp(summary),
        "fact_behavior": facts.fact_behavior(summary),
    }
    written = {name: write_table(df, f"{root}/transform/{name}") for name, df in built.items()}
    # The checkout fact is computed once, stored with its exact totals and
    # sale date, and both the published fact and every report read it back.
    sales = write_table(facts.checkout_sales(summary, rates), f"{root}/transform/_checkout_sales")
    write_table(facts.publish_checkout_fact(sales), f"{root}/transform/fact_checkout_success")
    report_frames = {
        "rp_sale_by_country": reports.sales_by_country(sales, written["dim_location"]),
        "rp_sale_by_product": reports.sales_by_product(sales, written["dim_product"]),
        "rp_sale_by_time": reports.sales_by_month(sales),
        "rp_sale_by_category": reports.sales_by_category(sales, written["dim_product"], written["dim_category"]),
    }
    for name, df in report_frames.items():
        write_table(df, f"{root}/report/{name}")


def materialize_warehouse(sources: dict[str, DataFrame], root: str) -> DataFrame:
    """Rebuild the warehouse (see ``write_warehouse``) and return one row per
    written table with its layer and row count."""
    counts = [
        table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("report" if name in REPORT_TABLES else "transform").alias("layer"),
            F.lit(name).alias("table_name"), "row_count")
        for name, table in sorted(write_warehouse(sources, root).items())
    ]
    return reduce(DataFrame.unionByName, counts)


def table_totals(written: dict[str, DataFrame]) -> DataFrame:
    """Rows and money of each table: the exact sum of its ``total_price`` or
    ``total_revenue``, NULL where it has neither."""
    totals = []
    for name, table in written.items():
        published = [F.col(c) for c in table.columns if c in ("total_price", "total_revenue")]
        amounts = table.select(money_from_double(published[0] if published else F.lit(None).cast("double")).alias("amount"))
        total = amounts.agg(F.count(F.lit(1)).alias("row_count"), sum_money("amount").alias("total"))
        totals.append(total.select(F.lit(name).alias("table_name"), "row_count",
                                   F.coalesce(dollars("total"), F.lit(0.0 if published else None)).alias("total")))
    return reduce(DataFrame.unionByName, totals)
