"""Reading the raw event log: one JSON object per physical line.

Lines are parsed on the JVM into ``VARIANT`` values, so a field may hold any
JSON type in any row. A line is kept when its trimmed text is one complete
JSON object. ``try_parse_json`` alone ignores text after the first value, so
the line is parsed once as ``[<line>,"<hash of line>"]``: only a complete value
gives a list of two elements that ends with the hash, which no text can hold
of itself. Of a repeated key the last value counts. Every step is a narrow
projection, so reading never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEPT = "kept"
BLANK = "blank"
MALFORMED = "malformed"
NOT_OBJECT = "not_object"

# White space removed around a line: the characters Python's str.strip removes
# (ASCII tab, line feed, vertical tab, form feed, carriage return, separators
# 0x1C-0x1F, space, next line, no-break space and the Unicode space separators).
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE))


def parse_text(text: Column) -> tuple[Column, Column]:
    """Whether trimmed text is exactly one JSON value, and that value as a
    VARIANT (NULL when it is not)."""
    closed = F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]'))
    wrapped = F.try_variant_get(F.try_parse_json(closed), "$", "array<variant>")
    ends = F.try_variant_get(F.get(wrapped, 1), "$", "string") == F.md5(text)
    valid = F.coalesce((F.array_size(wrapped) == 2) & ends, F.lit(False))
    return valid, F.when(valid, F.get(wrapped, 0))


# What comes before a number that isn't part of a text, from the last such number on,
# and the number itself.
_NUMBERS = r"""\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)"""


def parse_spelled(text: Column) -> Column:
    """JSON text as a VARIANT with each number as a text that keeps its spelling, such
    as ``1.50``. The hash of the whole text stands before it, which no other text
    in it can hold. Read values with ``as_spelled``."""
    return F.try_parse_json(F.regexp_replace(text, F.lit(_NUMBERS), F.concat(F.lit('$1"'), F.md5(text), F.lit('$2"'))))


def as_spelled(value: Column, text: Column) -> Column:
    """The JSON text of a value that ``parse_spelled`` gave for ``text``."""
    mark = F.concat(F.lit('"'), F.md5(text), F.lit('([^"]*)"'))
    return F.regexp_replace(F.to_json(value), mark, F.lit("$1"))


def accept_repeated_keys(df: DataFrame) -> None:
    """Lets the session parse objects that repeat a key, as JSON allows."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def classify_lines(event_lines: DataFrame) -> DataFrame:
    """``line_id``, ``line``, ``doc`` (the parsed object, NULL unless kept)
    and ``status``: kept, blank, malformed or not_object. A valid value is an
    object exactly when its text starts with ``{``."""
    accept_repeated_keys(event_lines)
    text = event_lines.select("line_id", "line", trimmed(F.col("line")).alias("text"))
    valid, value = parse_text(F.col("text"))
    parsed = text.select("line_id", "line", "text", valid.alias("valid"), value.alias("value"))
    status = (
        F.when(F.col("text") == "", F.lit(BLANK))
        .when(~F.col("valid"), F.lit(MALFORMED))
        .when(F.col("text").startswith("{"), F.lit(KEPT))
        .otherwise(F.lit(NOT_OBJECT))
    )
    return parsed.select(
        "line_id", "line",
        F.when(status == KEPT, F.col("value")).alias("doc"),
        status.alias("status"),
    )


def rows_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """The rows of ``df`` meeting ``condition``, projected to ``columns``.

    Written as an explode of a one-element (or NULL) array rather than a
    filter: the optimizer would push a filter below the parsing projection and
    parse every line twice, once to filter and once to project.
    """
    packed = F.explode(F.when(condition, F.array(F.struct(*columns))))
    return df.select(packed.alias("_row")).select("_row.*")


def read_event_lines(event_lines: DataFrame, with_text: bool = False) -> DataFrame:
    """One row per kept line: ``line_id`` and ``doc``, the parsed object as a
    VARIANT, and the ``line`` itself if asked for."""
    columns = ["line_id", "doc", "line"] if with_text else ["line_id", "doc"]
    return rows_where(classify_lines(event_lines), F.col("status") == KEPT, columns)


def ingest_counts(event_lines: DataFrame) -> DataFrame:
    """One row: every physical line counted, split into kept, blank and
    rejected lines. A single global aggregate, partial in every task."""
    status = F.col("status")
    return classify_lines(event_lines).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(status == KEPT).alias("kept_records"),
        F.count_if(status == BLANK).alias("blank_records"),
        F.count_if((status == MALFORMED) | (status == NOT_OBJECT)).alias("rejected_records"),
    )


def rejected_event_lines(event_lines: DataFrame) -> DataFrame:
    """Lines that are neither blank nor a JSON object, unchanged, with the
    reason: ``malformed`` (not valid JSON) or ``not_object``."""
    classified = classify_lines(event_lines).withColumnRenamed("status", "reason")
    return rows_where(classified, F.col("reason").isin(MALFORMED, NOT_OBJECT), ["line_id", "line", "reason"])


def kept_documents(event_lines: DataFrame) -> DataFrame:
    """``line_id`` and the trimmed text of every kept line, for steps that
    read the documents as JSON text."""
    classified = classify_lines(event_lines).withColumn("json", trimmed(F.col("line")))
    return rows_where(classified, F.col("status") == KEPT, ["line_id", "json"])


def read_log_files(spark, path: str) -> DataFrame:
    """Raw log files (UTF-8 text, one event per physical line) as the
    ``event_lines`` table: ``line_id`` and ``line``.

    Every physical line is kept, blank and malformed ones included, so the
    counts cover the whole log. ``line_id`` is unique and increases with the
    position of the line within each file (it is not dense across files).
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))
