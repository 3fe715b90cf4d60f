"""The dimension tables of the star schema.

Each value dimension is a ``distinct`` over a narrow projection of exploded
options; the distinct runs as a partial hash aggregate in every task before the
shuffle, so only distinct values cross the network however skewed the events.
Keys are MD5 surrogate keys (see ``shopflow.functions.keys``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.alloys import UNKNOWN_ALLOY, conform_alloy
from shopflow.functions.calendar import date_text, day_name, utc_date
from shopflow.functions.keys import surrogate_key
from shopflow.sources.tables import CATEGORY_COLUMNS

LOCATION_ATTRIBUTES = ["country_short", "country_long", "region", "city", "zip_code"]
PRODUCT_COLUMNS = [
    "product_id", "product_name", "product_price", "product_category", "product_category_2",
    "product_category_3", "product_category_4", "product_category_5", "product_category_6",
    "is_available",
]
UNKNOWN_LOCATION = "Unknown"
UNKNOWN_PRODUCT_NAME = "Unknown"
UNKNOWN_PRODUCT_PRICE = -1.0
NOT_IN_STOCK = "Not in stock"


def _value_dimension(values: DataFrame, value_col: str, key_col: str) -> DataFrame:
    distinct = values.select(F.col("v").alias(value_col)).distinct()
    return distinct.select(surrogate_key(value_col).alias(key_col), value_col)


def option_choices(summary: DataFrame) -> DataFrame:
    """The distinct combinations of options in events and their cart lines,
    shaped like ``summary``: the option dimensions are the same over both."""
    lines = F.transform("cart_products", lambda line: F.struct(line["option"].alias("option")))
    return summary.select("option", lines.alias("cart_products")).distinct()


def dim_alloy(summary: DataFrame) -> DataFrame:
    """Every conformed alloy name seen in event or cart options.

    Top-level elements labelled ``alloy`` or unlabelled give
    ``coalesce(value_label, alloy, 'unknown')``; cart options labelled
    ``alloy`` give ``coalesce(value_label, 'unknown')``; an event or cart line
    with no such option gives ``'unknown'``. Names are conformed by the alloy
    rule before the distinct.
    """
    unknown = F.lit(UNKNOWN_ALLOY)
    top = summary.select(
        F.explode_outer(
            F.filter("option", lambda o: (o.option_label == "alloy") | o.option_label.isNull())
        ).alias("o")
    ).select(F.coalesce(F.col("o.value_label"), F.col("o.alloy"), unknown).alias("v"))
    lines = summary.select(F.explode_outer("cart_products").alias("line"))
    cart = lines.select(
        F.explode_outer(F.filter("line.option", lambda o: o.option_label == "alloy")).alias("o")
    ).select(F.coalesce(F.col("o.value_label"), unknown).alias("v"))
    names = top.unionByName(cart).select(conform_alloy("v").alias("v"))
    return _value_dimension(names, "alloy_name", "alloy_key")


def dim_diamond(summary: DataFrame) -> DataFrame:
    """Every diamond value seen in options: top-level elements labelled
    ``diamond`` or unlabelled give ``coalesce(value_label, diamond)``, NULL
    kept; cart options labelled ``diamond`` give ``coalesce(value_label,
    'unknown')``."""
    top = summary.select(
        F.explode(F.filter("option", lambda o: (o.option_label == "diamond") | o.option_label.isNull()))
        .alias("o")
    ).select(F.coalesce(F.col("o.value_label"), F.col("o.diamond")).alias("v"))
    lines = summary.select(F.explode("cart_products").alias("line"))
    cart = lines.select(
        F.explode(F.filter("line.option", lambda o: o.option_label == "diamond")).alias("o")
    ).select(F.coalesce(F.col("o.value_label"), F.lit("unknown")).alias("v"))
    return _value_dimension(top.unionByName(cart), "diamond_value_label", "diamond_key")


def dim_pearl(summary: DataFrame, label: str = "pearl") -> DataFrame:
    """Every pearl colour in top-level options: elements labelled ``label`` or
    unlabelled give ``coalesce(value_label, pearlcolor)``, NULL kept."""
    top = summary.select(
        F.explode(F.filter("option", lambda o: (o.option_label == label) | o.option_label.isNull()))
        .alias("o")
    ).select(F.coalesce(F.col("o.value_label"), F.col("o.pearlcolor")).alias("v"))
    return _value_dimension(top, "pearl_value_label", "pearl_key")


def dim_stone(summary: DataFrame) -> DataFrame:
    """Every stone in top-level options: unlabelled elements and those whose
    label starts with ``stone`` give ``coalesce(value_label, stone)``."""
    top = summary.select(
        F.explode(F.filter("option", lambda o: o.option_label.startswith("stone") | o.option_label.isNull()))
        .alias("o")
    ).select(F.coalesce(F.col("o.value_label"), F.col("o.stone")).alias("v"))
    return _value_dimension(top, "stone", "stone_key")


def _top_field(summary: DataFrame, field: str) -> DataFrame:
    return summary.select(F.explode("option").alias("o")).select(F.col(f"o.{field}").alias("v"))


def dim_shape(summary: DataFrame) -> DataFrame:
    """Distinct ``shapediamond`` of top-level options, NULL and '' kept."""
    return _value_dimension(_top_field(summary, "shapediamond"), "shape", "shape_key")


def dim_collection(summary: DataFrame) -> DataFrame:
    """Distinct jewellery line (``Kollektion``) of top-level options."""
    return _value_dimension(_top_field(summary, "Kollektion"), "collection_value", "collection_key")


def dim_quality(summary: DataFrame) -> DataFrame:
    """Distinct (quality, quality_label) pairs of top-level options, keyed on
    both fields."""
    pairs = summary.select(F.explode("option").alias("o")).select("o.quality", "o.quality_label").distinct()
    return pairs.select(surrogate_key("quality", "quality_label").alias("quality_key"), "quality", "quality_label")


def dim_category(product: DataFrame) -> DataFrame:
    """Every non-empty category name used at any catalog level, from a single
    scan of the catalog (one unpivot, not six scans)."""
    names = product.select(F.explode(F.array(*CATEGORY_COLUMNS)).alias("category_name"))
    distinct = names.where(F.col("category_name").isNotNull() & (F.col("category_name") != "")).distinct()
    return distinct.select(surrogate_key("category_name").alias("category_id"), "category_name")


def product_ids(summary: DataFrame) -> DataFrame:
    """Distinct non-NULL product ids seen in events or their cart lines."""
    event_ids = summary.select(F.col("product_id"))
    cart_ids = summary.select(F.explode("cart_products.product_id").alias("product_id"))
    return event_ids.unionByName(cart_ids).where(F.col("product_id").isNotNull()).distinct()


def _product_attributes(product: DataFrame) -> DataFrame:
    return product.select(
        F.col("item_id"),
        F.col("item_name"), F.col("price"), F.col("dimension5"),
        *[F.col(c) for c in CATEGORY_COLUMNS],
    )


def _product_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "product_id",
        F.coalesce("item_name", F.lit(UNKNOWN_PRODUCT_NAME)).alias("product_name"),
        F.coalesce("price", F.lit(UNKNOWN_PRODUCT_PRICE)).alias("product_price"),
        F.col("item_category").alias("product_category"),
        *[F.col(f"item_category{i}").alias(f"product_category_{i}") for i in range(2, 7)],
        F.coalesce("dimension5", F.lit(NOT_IN_STOCK)).alias("is_available"),
    )


def dim_product(summary: DataFrame, product: DataFrame, unique: bool = False) -> DataFrame:
    """Every product id seen in events or carts, enriched from the catalog.

    Defaults: name ``'Unknown'``, price -1 and availability ``'Not in
    stock'``. Catalog items never seen in events are left out. By default a
    repeated catalog id gives one row per catalog row, as the warehouse always
    did; ``unique=True`` keeps one row per id, the smallest attribute tuple
    (NULL first), chosen by a per-key ``min`` aggregate that is partial before
    the shuffle.
    """
    catalog = _product_attributes(product)
    if unique:
        attrs = ["item_name", "price", "dimension5", *CATEGORY_COLUMNS]
        catalog = catalog.groupBy("item_id").agg(F.min(F.struct(*attrs)).alias("a")).select("item_id", "a.*")
    ids = product_ids(summary)
    joined = ids.join(catalog, ids["product_id"] == catalog["item_id"], "left")
    return _product_columns(joined)


def dim_location(location: DataFrame, unique: bool = False) -> DataFrame:
    """Geography per visitor IP with ``'-'`` read as ``'Unknown'``.

    NULL IPs are dropped and exact repeats collapse. By default an IP with two
    differing rows keeps both, as the warehouse always did; ``unique=True``
    keeps the smallest attribute tuple (NULL first) per IP.
    """
    def unknown(c: str) -> Column:
        return F.when(F.col(c) == "-", F.lit(UNKNOWN_LOCATION)).otherwise(F.col(c))

    rows = location.where(F.col("ip").isNotNull()).select(
        "ip",
        unknown("country_short").alias("country_short"),
        unknown("country_long").alias("country_long"),
        unknown("region").alias("region"),
        unknown("city").alias("city"),
        unknown("zipcode").alias("zip_code"),
    )
    if unique:
        rows = rows.groupBy("ip").agg(F.min(F.struct(*LOCATION_ATTRIBUTES)).alias("a")).select("ip", "a.*")
    else:
        rows = rows.distinct()
    return rows.select(surrogate_key("ip").alias("location_key"), "ip", *LOCATION_ATTRIBUTES)


def conflicting_locations(location: DataFrame) -> DataFrame:
    """IPs with more than one distinct location-dimension row, which multiply
    revenue in country reports."""
    rows = dim_location(location)
    return rows.groupBy("ip").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def dim_timestamp(summary: DataFrame) -> DataFrame:
    """One row per distinct event second (NULL included) with its UTC calendar
    attributes, keyed on the hash of its date: many seconds share a key."""
    seconds = summary.select("time_stamp").distinct()
    date = utc_date("time_stamp")
    dow = F.dayofweek(date)
    return seconds.select(
        surrogate_key(date_text(date)).alias("date_key"),
        date.alias("date_time"),
        "time_stamp",
        date.alias("full_date"),
        F.year(date).cast("bigint").alias("year"),
        F.month(date).cast("bigint").alias("month"),
        F.quarter(date).cast("bigint").alias("quarter"),
        F.dayofmonth(date).cast("bigint").alias("day_of_month"),
        dow.cast("bigint").alias("day_of_week"),
        day_name(date).alias("day_of_week_string"),
        F.substring(day_name(date), 1, 3).alias("day_of_week_short"),
        F.when(dow.between(2, 6), F.lit("Weekday")).otherwise(F.lit("Weekend")).alias("is_weekday_or_weekend"),
    )


def dates_with_seconds(summary: DataFrame) -> DataFrame:
    """Per UTC date, the number of distinct non-NULL event seconds: how many
    time-dimension rows share that date's key."""
    seconds = summary.where(F.col("time_stamp").isNotNull()).select("time_stamp").distinct()
    return seconds.groupBy(utc_date("time_stamp").alias("sale_date")).agg(F.count(F.lit(1)).alias("n_seconds"))

