"""Revenue reports over the checkout fact.

Every report first aggregates the fact by its join key (location, product or
date), so each dimension join sees one row per key: the hot IP or product that
holds a large share of sales becomes a single row before any shuffle join, and
the final ranking windows run over a few aggregated rows. Money is summed exactly,
whatever its size, and returned as DOUBLE.

The join multiplicities match the warehouse's: a key with two dimension rows
counts its sales twice, and a sale with no dimension row lands in a NULL group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.money import dollars, minus, money_from_double, sum_money, times
from shopflow.session import cut_lineage

PRODUCT_CATEGORY_COLUMNS = ["product_category"] + [f"product_category_{i}" for i in range(2, 7)]


def _rank_by_revenue(partition_by: list[str] | None = None) -> F.Column:
    window = Window.partitionBy(*(partition_by or [])).orderBy(F.col("total_revenue").desc_nulls_last())
    return F.rank().over(window).cast("bigint")


def _with_revenue_rank(report: DataFrame) -> DataFrame:
    """Adds ``revenue_rank`` to a report of any length: ranks are counted within
    ranges of revenue, and each range starts after the rows of those before it.
    Equal revenues always share a range."""
    by_revenue = F.col("total_revenue").desc_nulls_last()
    ranges = cut_lineage(report.repartitionByRange(by_revenue).withColumn("range", F.spark_partition_id()))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("n")).select(
        "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = F.rank().over(Window.partitionBy("range").orderBy(by_revenue))
    return ranges.withColumn("within", within).join(starts, "range").select(
        *report.columns, (F.col("start") + F.col("within")).cast("bigint").alias("revenue_rank"))


def _revenue_per_key(sales: DataFrame, key: str) -> DataFrame:
    return sales.groupBy(key).agg(
        sum_money("total_price").alias("revenue"),
        F.count("total_price").alias("priced_lines"),
        F.count(F.lit(1)).alias("lines"),
    )


def sales_by_country(sales: DataFrame, locations: DataFrame) -> DataFrame:
    """Revenue and priced-sale count per ``country_long``, ranked by revenue
    (ties share a rank; NULL revenue ranks last)."""
    per_ip = _revenue_per_key(sales, "location_key")
    joined = per_ip.join(locations.select("location_key", "country_long"), "location_key", "left")
    per_country = joined.groupBy("country_long").agg(
        F.sum("priced_lines").cast("bigint").alias("sales_count"),
        sum_money("revenue").alias("total_revenue"),
    )
    return per_country.select(
        "country_long", "sales_count",
        dollars("total_revenue").alias("total_revenue"),
        _rank_by_revenue().alias("revenue_rank"),
    )


def sales_by_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and sold lines per product name (not id), ranked by revenue.

    ``products_sold`` counts fact lines with a product key, not units.
    """
    per_product = _revenue_per_key(sales, "product_key")
    names = products.select("product_id", "product_name")
    joined = per_product.join(names, per_product["product_key"] == names["product_id"], "left")
    per_name = joined.groupBy("product_name").agg(
        sum_money("revenue").alias("total_revenue"),
        F.sum(F.when(F.col("product_key").isNotNull(), F.col("lines")).otherwise(F.lit(0)))
        .cast("bigint").alias("products_sold"),
    )
    return _with_revenue_rank(per_name).withColumn("total_revenue", dollars("total_revenue"))


def sales_by_month(sales: DataFrame, seconds_per_date: DataFrame | None = None) -> DataFrame:
    """Monthly revenue ranked within each year; a sale without a time falls
    in the (NULL, NULL) group.

    Each sale counts once. Passing ``seconds_per_date`` (``sale_date``,
    ``n_seconds``) reproduces the monthly figure obtained by joining the
    second-grained time dimension on its date key, which counts each sale once
    per distinct event second of its day.
    """
    per_date = sales.groupBy("sale_date").agg(sum_money("total_price").alias("revenue"))
    if seconds_per_date is not None:
        per_date = per_date.join(seconds_per_date, "sale_date", "left").select(
            "sale_date",
            times("revenue", F.coalesce(F.col("n_seconds"), F.lit(1))).alias("revenue"),
        )
    per_month = per_date.groupBy(
        F.year("sale_date").cast("bigint").alias("year"),
        F.month("sale_date").cast("bigint").alias("month"),
    ).agg(sum_money("revenue").alias("total_revenue"))
    return per_month.select(
        "year", "month",
        dollars("total_revenue").alias("total_revenue"),
        _rank_by_revenue(["year"]).alias("revenue_rank"),
    )


def sales_by_alloy(sales: DataFrame, alloys: DataFrame) -> DataFrame:
    """Revenue and priced-sale count per conformed alloy name, ranked by
    revenue. Sales without an alloy option count under ``unknown``; the
    alloy dimension has one row per name, so every sale counts once."""
    per_key = _revenue_per_key(sales, "alloy_key")
    joined = per_key.join(alloys.select("alloy_key", "alloy_name"), "alloy_key", "left")
    per_name = joined.groupBy("alloy_name").agg(
        F.sum("priced_lines").cast("bigint").alias("sales_count"),
        sum_money("revenue").alias("total_revenue"),
    )
    return per_name.select(
        "alloy_name", "sales_count",
        dollars("total_revenue").alias("total_revenue"),
        _rank_by_revenue().alias("revenue_rank"),
    )


def first_category(skip_blank: bool = False) -> F.Column:
    """A product's category: its first non-NULL level, or with ``skip_blank``
    its first level that is neither NULL nor ''."""
    levels = [F.col(c) for c in PRODUCT_CATEGORY_COLUMNS]
    if skip_blank:
        levels = [F.when(c != "", c) for c in levels]
    return F.coalesce(*levels)


def sales_by_category(sales: DataFrame, products: DataFrame, categories: DataFrame,
                      skip_blank: bool = False) -> DataFrame:
    """Revenue per catalog category, each sale credited to its product's first
    category only (not a rollup). Every category appears, with 0 when unsold;
    rows are ordered by revenue, highest first.

    By default an empty first level wins and matches no category, so that
    revenue leaves the report (the warehouse's established figure); ``skip_blank``
    falls through to the next level.
    """
    per_product = sales.groupBy("product_key").agg(sum_money("total_price").alias("revenue"))
    product_category = products.select("product_id", first_category(skip_blank).alias("category_name"))
    joined = per_product.join(product_category, per_product["product_key"] == product_category["product_id"])
    per_category = joined.where(F.col("category_name").isNotNull()).groupBy("category_name").agg(
        sum_money("revenue").alias("revenue")
    )
    report = categories.join(per_category, "category_name", "left")
    return report.select(
        "category_id", "category_name",
        F.coalesce(dollars("revenue"), F.lit(0.0)).alias("total_revenue"),
    )


def report_total(report: DataFrame, name: str) -> DataFrame:
    """One row: the report's name and the exact sum of its published revenue (NULL
    counting 0)."""
    amounts = report.select(money_from_double(F.coalesce("total_revenue", F.lit(0.0))).alias("amount"))
    total = amounts.agg(sum_money("amount").alias("total"))
    return total.select(F.lit(name).alias("report"), F.coalesce("total", money_from_double(F.lit(0.0))).alias("total"))


def reconcile_revenue_totals(sales: DataFrame, reports: dict[str, DataFrame]) -> DataFrame:
    """Each report's total against the fact's, exposing revenue multiplied or
    lost by dimension joins. The comparison runs over a handful of one-row
    aggregates."""
    fact = sales.agg(sum_money("total_price").alias("total")).select(
        F.lit(None).cast("string").alias("report"), F.coalesce("total", money_from_double(F.lit(0.0))).alias("total"))
    rows = reduce(DataFrame.unionByName, [report_total(report, name) for name, report in reports.items()], fact)
    fact_total = F.max(F.when(F.col("report").isNull(), F.col("total"))).over(Window.partitionBy())
    compared = rows.withColumn("fact", fact_total).where("report is not null").withColumn("difference", minus("total", "fact"))
    return compared.select("report", dollars("total").alias("report_total"), dollars("fact").alias("fact_total"),
                           dollars("difference").alias("difference"))


__all__ = [
    "first_category", "reconcile_revenue_totals", "sales_by_alloy", "sales_by_category",
    "sales_by_country", "sales_by_month", "sales_by_product",
]
