"""Declared schemas of the shop's tables and typed scans of them.

Tables are read under these schemas, never inferred, so a scan prunes columns
and pushes filters into Parquet, and a drifting file fails loudly.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopflow.sources.event_log import accept_repeated_keys, parse_text, trimmed

EVENT_OPTION_FIELDS = [
    "option_label", "value_label", "alloy", "diamond", "pearlcolor", "stone",
    "shapediamond", "quality", "quality_label", "Kollektion",
]
EVENT_OPTION_TYPE = "array<struct<" + ", ".join(f"{f}: string" for f in EVENT_OPTION_FIELDS) + ">>"
CART_OPTION_TYPE = "array<struct<option_label: string, value_label: string>>"
CART_TYPE = (
    "array<struct<product_id: bigint, amount: bigint, price: string, currency: string, "
    f"option: {CART_OPTION_TYPE}>>"
)

SCHEMAS = {
    "summary": (
        "time_stamp bigint, ip string, collection string, product_id bigint, currency string, "
        "local_time string, order_id bigint, recommendation_product_position bigint, "
        f"utm_source string, utm_medium string, option {EVENT_OPTION_TYPE}, cart_products {CART_TYPE}, "
        "store_id string, device_id string, user_agent string, current_url string, referrer_url string"
    ),
    "product": (
        "item_id bigint, item_name string, price double, dimension5 string, item_category string, "
        "item_category2 string, item_category3 string, item_category4 string, item_category5 string, "
        "item_category6 string"
    ),
    "location": (
        "ip string, country_short string, country_long string, region string, city string, zipcode string"
    ),
    "currency_exchange": "currency_code string, exchange_rate_to_usd decimal(14,10)",
    "event_lines": "line_id bigint, line string",
    "sitemaps": "url string, xml string",
    "product_pages": "url string, html string",
    "image_fetches": "image_url string, ok boolean",
    "crawl_ledger": "url string",
}

CATEGORY_COLUMNS = [
    "item_category", "item_category2", "item_category3", "item_category4", "item_category5", "item_category6",
]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``{tables_dir}/{name}.parquet`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


WAREHOUSE_SOURCES = ["summary", "product", "location", "currency_exchange"]


def from_json_text(text: Column, data_type: str) -> Column:
    """JSON text as a value of the type. It is read as a VARIANT first, so a number
    may be written as text, and a nested field that doesn't fit is NULL without
    taking its neighbours along. Text that isn't one JSON value is NULL."""
    return F.try_variant_get(parse_text(trimmed(text))[1], "$", data_type)


def typed(stored: DataFrame, name: str, keep: Iterable[str] = ()) -> DataFrame:
    """A stored table under the declared schema of ``name``, with the further columns
    to ``keep``.

    Columns that were exported as JSON text, such as the options of an event, are
    typed; a column that the table lacks is NULL. Any other difference from the
    declared types is an error.
    """
    accept_repeated_keys(stored)
    columns, wrong = [], []
    for field in schema_of(name):
        declared = field.dataType.simpleString()
        held = stored.schema[field.name].dataType.simpleString() if field.name in stored.columns else None
        column = F.col(f"`{field.name}`") if held else F.lit(None).cast(declared)
        if held == "string" != declared:
            column = from_json_text(column, declared)
        elif held not in (None, declared):
            wrong.append(f"{field.name} is {held}, not {declared}")
        columns.append(column.alias(field.name))
    if wrong:
        raise TypeError(f"table {name}: {'; '.join(wrong)}")
    return stored.select(*columns, *keep)


def typed_json_lines(lines: DataFrame, name: str, json_col: str = "json") -> DataFrame:
    """Whole rows stored as one JSON object each, such as the exported events, under
    the declared schema of ``name``. Fields that are absent or don't fit are NULL."""
    accept_repeated_keys(lines)
    rows = lines.select(parse_text(trimmed(F.col(json_col)))[1].alias("_row"))
    return rows.select(*[
        F.try_variant_get("_row", F.lit(f"$['{field.name}']"), field.dataType.simpleString()).alias(field.name)
        for field in schema_of(name)])


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def stored_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table as its files declare it."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def load_sources(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four warehouse inputs, typed: summary, product, location and
    currency_exchange."""
    return {name: typed(stored_table(spark, tables_dir, name), name) for name in WAREHOUSE_SOURCES}


def column_figures(stored: DataFrame, name: str) -> DataFrame:
    """What typing a stored table gives, one row per declared column: ``row_count``,
    ``value_count`` (not NULL), ``unreadable_count`` (stored, but NULL once typed)
    and ``checksum``, which changes with any value, at any depth, but not with the
    order of rows. One pass over the table."""
    names = [field.name for field in schema_of(name)]
    held = F.struct(*[(F.col(f"`{c}`").isNotNull() if c in stored.columns else F.lit(False)).alias(c) for c in names])
    rows = typed(stored.withColumn("_held", held), name, keep=["_held"])
    figures = [F.struct(
        F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("data_type"),
        F.count(F.lit(1)).alias("row_count"), F.count(F.col(field.name)).alias("value_count"),
        F.count_if(F.col("_held")[field.name] & F.col(field.name).isNull()).alias("unreadable_count"),
        F.coalesce(F.sum(F.xxhash64(field.name).cast("decimal(20,0)")), F.lit(0)).cast("string").alias("checksum"),
    ) for field in schema_of(name)]
    return rows.agg(F.array(*figures).alias("figures")).select(F.lit(name).alias("table_name"), F.inline("figures"))
