"""Unnesting the product options carried by events and cart lines.

Options come in two encodings in one array: labelled elements set
``option_label``/``value_label``, wide elements leave both NULL and set named
fields such as ``alloy``. These operators explode the arrays with positions so
repeated events and lines stay distinguishable; explode is a narrow operator,
so none of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.sources.tables import EVENT_OPTION_FIELDS

# Wide option fields read by the pivot, with the label that selects value_label.
PIVOT_ATTRIBUTES = {
    "alloy": ("alloy", "alloy"),
    "diamond": ("diamond", "diamond"),
    "pearl": ("pearl", "pearlcolor"),
    "stone": ("stone", "stone"),
}


def event_options(summary: DataFrame) -> DataFrame:
    """One row per element of each event's top-level ``option`` array.

    Events with an empty or NULL array give no rows; a NULL element gives a row
    whose option fields are all NULL. ``pos`` is 1-based.
    """
    exploded = summary.select(
        "time_stamp", "ip", "collection", "product_id", "currency",
        F.posexplode("option").alias("pos0", "opt"),
    )
    return exploded.select(
        "time_stamp", "ip", "collection", "product_id", "currency",
        (F.col("pos0") + 1).cast("bigint").alias("pos"),
        *[F.col("opt")[f].alias(f) for f in EVENT_OPTION_FIELDS],
    )


def cart_lines(summary: DataFrame) -> DataFrame:
    """One row per non-NULL cart line of each event, with its 1-based
    position."""
    lines = summary.select(
        "time_stamp", "ip", "collection", "product_id", "currency",
        F.posexplode("cart_products").alias("line_pos0", "line"),
    ).where(F.col("line").isNotNull())
    return lines.select(
        "time_stamp", "ip", "collection",
        F.col("product_id").alias("event_product_id"),
        F.col("currency").alias("event_currency"),
        (F.col("line_pos0") + 1).cast("bigint").alias("line_pos"),
        F.col("line.product_id").alias("product_id"),
        F.col("line.amount").alias("amount"),
        F.col("line.price").alias("price"),
        F.col("line.currency").alias("currency"),
        F.col("line.option").alias("options"),
    )


def cart_options(summary: DataFrame) -> DataFrame:
    """One row per option of each cart line of each event.

    Lines with an empty or NULL option array give no rows; a NULL option gives
    NULL label and value. Positions are 1-based.
    """
    lines = cart_lines(summary)
    exploded = lines.select(
        "time_stamp", "ip", "collection", "line_pos", "product_id", "amount", "price", "currency",
        F.posexplode("options").alias("option_pos0", "opt"),
    )
    return exploded.select(
        "time_stamp", "ip", "collection", "line_pos",
        (F.col("option_pos0") + 1).cast("bigint").alias("option_pos"),
        "product_id", "amount", "price", "currency",
        F.col("opt.option_label").alias("option_label"),
        F.col("opt.value_label").alias("value_label"),
    )


def option_value(attribute: str, label: Column | None = None, value: Column | None = None,
                 wide: dict[str, Column] | None = None) -> Column:
    """The value an option element gives for ``attribute``: ``value_label`` when
    the label selects the attribute, else the element's wide field."""
    label = F.col("option_label") if label is None else label
    value = F.col("value_label") if value is None else value
    selector, field = PIVOT_ATTRIBUTES[attribute]
    wide_value = F.col(field) if wide is None else wide[field]
    matches = label.startswith(selector) if attribute == "stone" else (label == F.lit(selector))
    return F.when(matches, value).otherwise(wide_value)


def pivot_options(summary: DataFrame) -> DataFrame:
    """One alloy, diamond, pearl and stone value per event grain.

    The grain is (time_stamp, ip, product_id, currency, collection), with NULLs
    grouping together, over events with at least one non-NULL option element.
    Each value is the largest, by code point, of what the elements give. The
    aggregate is partial on the map side, so repeated events collapse before the
    shuffle.
    """
    grain = ["time_stamp", "ip", "product_id", "currency", "collection"]
    # A NULL element contributes nothing, so it is dropped before the explode.
    non_null = summary.select(
        *grain, F.filter("option", lambda o: o.isNotNull()).alias("option"))
    elements = non_null.select(*grain, F.explode("option").alias("opt")).select(*grain, "opt.*")
    return elements.groupBy(*grain).agg(
        *[F.max(option_value(a)).alias(f"{a}_value") for a in PIVOT_ATTRIBUTES]
    )
