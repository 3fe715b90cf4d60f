"""Cleaning raw event documents.

Each step takes a DataFrame with a VARIANT column ``doc`` holding one JSON
object per row and returns it with ``doc`` rewritten, leaving every other field
intact. The top level is edited as a ``map<string,variant>`` with Spark's map
functions and rebuilt with ``to_variant_object``; an absent key is a SQL NULL
lookup, while a JSON null is a variant null, so the steps can tell the two
apart. Everything runs as narrow JVM-side projections: no shuffle, no Python.
Every step is idempotent.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.sources.event_log import as_spelled, parse_spelled
from shopflow.sources.tables import CART_TYPE, EVENT_OPTION_TYPE

DOC = "doc"
ID_FIELD = "_id"
UTM_FIELDS = ("utm_source", "utm_medium")
INT_FIELDS = ("order_id", "recommendation_product_position")
LOCAL_TIME_FIELD = "local_time"
OPTION_FIELD = "option"
CART_FIELD = "cart_products"

# A wall-clock time with a four-digit year and one- or two-digit parts.
_LOOSE_TIME = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"

_JSON_NULL = "parse_json('null')"
_EMPTY_LIST = "parse_json('[]')"


def _as_map(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _type_of(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is(v: Column, kind: str) -> Column:
    """Whether a value is a JSON object or list, without walking its
    contents as ``schema_of_variant`` would."""
    target = {"OBJECT": "map<string,variant>", "ARRAY": "array<variant>"}[kind]
    return F.try_variant_get(v, "$", target).isNotNull()


def _rebuild(m: Column) -> Column:
    return F.to_variant_object(m)


def _edit(df: DataFrame, edit) -> DataFrame:
    """Apply ``edit`` (map column -> map column) to the top level of ``doc``.

    The map is projected first, so the edit references a column rather than
    repeating the parse; each step is then one linear-size expression.
    """
    return (df.withColumn("_top", _as_map(F.col(DOC)))
            .withColumn(DOC, _rebuild(edit(F.col("_top"))))
            .drop("_top"))


def _set(m: Column, key: str, value: Column) -> Column:
    """``m`` with ``key`` set to ``value``, other keys unchanged."""
    return F.map_concat(F.map_filter(m, lambda k, _: k != F.lit(key)), F.create_map(F.lit(key), value))


def _rewrite_values(m: Column, rewrites: dict) -> Column:
    """``m`` with the value of each present key in ``rewrites`` replaced by
    ``rewrites[key](value)``; absent keys stay absent."""
    def one(k: Column, v: Column) -> Column:
        out = None
        for key, rewrite in rewrites.items():
            out = (F.when(k == F.lit(key), rewrite(v)) if out is None
                   else out.when(k == F.lit(key), rewrite(v)))
        return out.otherwise(v)
    return F.transform_values(m, one)


def drop_fields(df: DataFrame, fields: tuple[str, ...] = (ID_FIELD,)) -> DataFrame:
    """Remove top-level keys (by default the document-store ``_id``); nested
    keys of the same name stay."""
    names = F.array(*[F.lit(f) for f in fields])
    return _edit(df, lambda m: F.map_filter(m, lambda k, _: ~F.array_contains(names, k)))


SPELLED = "_spelled"


def _with_spelling(df: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Adds the document with its numbers as the source ``line`` spells them, for the
    few documents where one of the fields holds a fraction or a list."""
    def uncertain(field: str) -> Column:
        return _type_of(F.try_variant_get(DOC, F.lit(f"$['{field}']"), "variant")).rlike("^(DOUBLE|FLOAT|DECIMAL|ARRAY)")

    needed = reduce(or_, [F.coalesce(uncertain(field), F.lit(False)) for field in fields])
    return df.withColumn(SPELLED, F.when(needed, parse_spelled(F.col("line"))))


def _stringify(field: str):
    """A JSON value spelled as Python's ``str`` spells the parsed value: text as is,
    null as ``None``, booleans as ``True``/``False``, integers as their digits.
    Fractions and lists come as they stand in the line, without spaces."""
    def rewrite(v: Column) -> Column:
        kind = _type_of(v)
        original = F.try_variant_get(SPELLED, F.lit(f"$['{field}']"), "variant")
        text = (
            F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))
            .when(kind == "VOID", F.lit("None"))
            .when(kind == "BOOLEAN", F.initcap(F.to_json(v)))
            .when(original.isNotNull(), as_spelled(original, F.col("line")))
            .otherwise(F.to_json(v))
        )
        return F.when(_is(v, "OBJECT"), v).otherwise(text.cast("variant"))
    return rewrite


def stringify_fields(df: DataFrame, fields: tuple[str, ...] = UTM_FIELDS) -> DataFrame:
    """Make the campaign fields text; objects and absent keys are untouched. Numbers
    keep the spelling of the source ``line``, which the table has to hold."""
    spelled = _with_spelling(df, fields)
    return _edit(spelled, lambda m: _rewrite_values(m, {f: _stringify(f) for f in fields})).drop(SPELLED)


def integer_value(v: Column) -> Column:
    """A JSON value read as a 64-bit integer: integers kept, fractions
    truncated toward zero, booleans 1/0, integer text (white space allowed)
    parsed; anything else NULL."""
    return F.try_variant_get(v, "$", "bigint")


def _coerce(v: Column) -> Column:
    as_int = integer_value(v)
    return (
        F.when(_is(v, "OBJECT"), v)
        .when(as_int.isNotNull(), as_int.cast("variant"))
        .otherwise(F.expr(_JSON_NULL))
    )


def coerce_int_fields(df: DataFrame, fields: tuple[str, ...] = INT_FIELDS) -> DataFrame:
    """Make id-like fields integers, JSON null when unreadable; objects and
    absent keys are untouched."""
    return _edit(df, lambda m: _rewrite_values(m, {f: _coerce for f in fields}))


def pad_wall_clock(text: Column) -> Column:
    """``y-M-d H:m:s`` text with a valid date and 24-hour time as
    ``yyyy-MM-dd HH:mm:ss``; NULL for anything else."""
    parts = [F.regexp_extract(text, _LOOSE_TIME, i).cast("int") for i in range(1, 7)]
    valid_date = F.try_make_timestamp_ntz(*[p for p in parts[:3]], F.lit(0), F.lit(0), F.lit(0)).isNotNull()
    valid_time = (parts[3] < 24) & (parts[4] < 60) & (parts[5] < 60)
    padded = F.format_string("%04d-%02d-%02d %02d:%02d:%02d", *parts)
    return F.when(text.rlike(_LOOSE_TIME) & valid_date & valid_time, padded)


def _pad_time(v: Column) -> Column:
    padded = pad_wall_clock(F.when(_type_of(v) == "STRING", F.try_variant_get(v, "$", "string")))
    return F.when(padded.isNotNull(), padded.cast("variant")).otherwise(v)


def normalize_local_time(df: DataFrame, field: str = LOCAL_TIME_FIELD) -> DataFrame:
    """Zero-pad a loose wall-clock time; anything else (invalid dates, other
    layouts, null, numbers) passes unchanged."""
    return _edit(df, lambda m: _rewrite_values(m, {field: _pad_time}))


def _empty_cart_options(field: str = OPTION_FIELD):
    # Each line is read as a map once (first transform) and edited from that
    # (second transform): lambda bodies get no common-subexpression reuse.
    def as_map(line: Column) -> Column:
        return F.struct(line.alias("line"), _as_map(line).alias("m"))

    def fix_line(entry: Column) -> Column:
        m = entry["m"]
        opt = F.try_element_at(m, F.lit(field))
        needs_fix = m.isNotNull() & F.map_contains_key(m, field) & ~_is(opt, "ARRAY")
        return F.when(needs_fix, _rebuild(_set(m, field, F.expr(_EMPTY_LIST)))).otherwise(entry["line"])

    def rewrite(v: Column) -> Column:
        lines = F.try_variant_get(v, "$", "array<variant>")
        fixed = F.transform(F.transform(lines, as_map), fix_line)
        return F.when(lines.isNotNull(), F.to_variant_object(fixed)).otherwise(v)
    return rewrite


def normalize_cart_options(df: DataFrame, cart: str = CART_FIELD, field: str = OPTION_FIELD) -> DataFrame:
    """In each object of a list ``cart_products``, a present non-list
    ``option`` becomes ``[]``."""
    return _edit(df, lambda m: _rewrite_values(m, {cart: _empty_cart_options(field)}))


def _as_list(v: Column) -> Column:
    return F.when(_is(v, "ARRAY"), v).otherwise(F.to_variant_object(F.array(v)))


def _add_missing_list(m: Column, field: str) -> Column:
    missing = F.when(F.map_contains_key(m, field), F.create_map().cast("map<string,variant>")).otherwise(
        F.create_map(F.lit(field), F.expr(_EMPTY_LIST)))
    return F.map_concat(m, missing)


def wrap_event_options(df: DataFrame, field: str = OPTION_FIELD) -> DataFrame:
    """Make the top-level ``option`` a list: a list stays, another present
    value v becomes ``[v]`` (null becomes ``[null]``), absent becomes ``[]``."""
    wrapped = _edit(df, lambda m: _rewrite_values(m, {field: _as_list}))
    return _edit(wrapped, lambda m: _add_missing_list(m, field))


def clean_documents(docs: DataFrame) -> DataFrame:
    """All cleaning steps with one map round trip: drop ``_id``, then one
    pass over the top-level values that stringifies campaign fields, coerces
    id-like integers, pads local times, empties non-list cart options and
    wraps the top-level option, then add an empty option list where absent. The
    table has to hold the source ``line`` too."""
    rewrites = {f: _stringify(f) for f in UTM_FIELDS}
    rewrites.update({f: _coerce for f in INT_FIELDS})
    rewrites[LOCAL_TIME_FIELD] = _pad_time
    rewrites[CART_FIELD] = _empty_cart_options(OPTION_FIELD)
    rewrites[OPTION_FIELD] = _as_list
    names = F.array(F.lit(ID_FIELD))
    edited = _with_spelling(docs, UTM_FIELDS).withColumn("_top", _rewrite_values(
        F.map_filter(_as_map(F.col(DOC)), lambda k, _: ~F.array_contains(names, k)), rewrites))
    return edited.withColumn(DOC, _rebuild(_add_missing_list(F.col("_top"), OPTION_FIELD))).drop("_top", SPELLED)


CLEAN_COLUMNS = [
    "line_id", "time_stamp", "ip", "collection", "product_id", "currency", "local_time", "order_id",
    "recommendation_product_position", "utm_source", "utm_medium", "option", "cart_products",
]


def _integer_only(v: Column) -> Column:
    """Integers or integer text; fractions and other values are NULL."""
    t = _type_of(v)
    integral = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | (t == "STRING")
    return F.when(integral, F.try_variant_get(v, "$", "bigint"))


def _text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def typed_events(cleaned: DataFrame) -> DataFrame:
    """Cleaned documents projected to the summary's declared types. An absent
    field, or a value that does not fit the type, is NULL; struct fields take
    text, other JSON values their JSON text; list elements that are not
    objects become NULL elements."""
    d = F.col(DOC)

    def field(name: str) -> Column:
        return F.try_variant_get(d, f"$['{name}']", "variant")

    cart_line = (
        "struct<product_id: bigint, amount: bigint, price: string, currency: string, option: variant>"
    )
    lines = F.try_variant_get(field(CART_FIELD), "$", "array<variant>")

    def read_line(line: Column) -> Column:
        # Cast each line once; the next transform reads the cast's fields.
        return F.struct(line.alias("raw"), F.try_variant_get(line, "$", cart_line).alias("s"))

    def typed_line(entry: Column) -> Column:
        s = entry["s"]
        opts = F.try_variant_get(s["option"], "$", "array<variant>")
        return F.when(s.isNotNull(), F.struct(
            _integer_only(F.try_variant_get(entry["raw"], "$.product_id", "variant")).alias("product_id"),
            _integer_only(F.try_variant_get(entry["raw"], "$.amount", "variant")).alias("amount"),
            s["price"].alias("price"),
            s["currency"].alias("currency"),
            F.transform(opts, lambda o: F.try_variant_get(
                o, "$", "struct<option_label: string, value_label: string>")).alias("option"),
        ))

    options = F.try_variant_get(field(OPTION_FIELD), "$", "array<variant>")
    option_struct = EVENT_OPTION_TYPE[len("array<"):-1]
    return cleaned.select(
        "line_id",
        _integer_only(field("time_stamp")).alias("time_stamp"),
        _text(field("ip")).alias("ip"),
        _text(field("collection")).alias("collection"),
        _integer_only(field("product_id")).alias("product_id"),
        _text(field("currency")).alias("currency"),
        _text(field(LOCAL_TIME_FIELD)).alias("local_time"),
        F.try_variant_get(field("order_id"), "$", "bigint").alias("order_id"),
        F.try_variant_get(field("recommendation_product_position"), "$", "bigint")
        .alias("recommendation_product_position"),
        _text(field("utm_source")).alias("utm_source"),
        _text(field("utm_medium")).alias("utm_medium"),
        F.transform(options, lambda o: F.try_variant_get(o, "$", option_struct)).alias("option"),
        F.transform(F.transform(lines, read_line), typed_line).cast(CART_TYPE).alias("cart_products"),
    )
