"""Reading localised price text as exact numbers.

A price may have any number of digits, more than a DECIMAL holds. It is therefore
kept as the text of the number in its one shortest form (``1234.5``), so equal
prices are equal texts. Cast it to DOUBLE to show it, and multiply it with
``shopflow.operators.currency.exact_total``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO = "0"

# Text of a plain decimal number: ASCII digits, at least one, at most one dot.
_PLAIN_NUMBER = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"

# The shop's "dot decimal" layout: 1-3 digits, comma-grouped thousands, a dot
# and exactly two decimals, e.g. 1,234.56.
_DOT_DECIMAL = r"^[0-9]{1,3}(,[0-9]{3})*\.[0-9]{2}\z"

# Separators understood by the locale-aware reader: dot, comma, apostrophe,
# Arabic decimal separator (U+066B) and space.
_SEP_CLASS = "[.,'٫ ]"


def parse_price(text: Column | str) -> Column:
    """The shop's fixed rule.

    Text in the dot-decimal layout loses its commas. Any other text loses every
    apostrophe and dot, and each comma or U+066B becomes a dot. The result must
    be a plain decimal number, else NULL. So ``1.234,56`` and ``1,234.56`` are
    1234.56, ``1234.56`` is 123456, ``1,234`` is 1.234 and ``1 234,56`` is NULL.
    """
    t = F.col(text) if isinstance(text, str) else text
    cleaned = F.when(t.rlike(_DOT_DECIMAL), F.regexp_replace(t, ",", "")).otherwise(
        F.translate(t, ",٫'.", "..")
    )
    return _cast_plain(cleaned)


def _cast_plain(cleaned: Column) -> Column:
    """A plain number without needless zeros, NULL for other text."""
    whole = F.ltrim(F.substring_index(cleaned, ".", 1), F.lit("0"))
    whole = F.when(whole == "", ZERO).otherwise(whole)
    fraction = F.rtrim(F.concat(F.lit("."), F.substring_index(cleaned, ".", -1)), F.lit("0"))
    with_fraction = F.contains(cleaned, F.lit(".")) & (fraction != ".")
    return F.when(cleaned.rlike(_PLAIN_NUMBER), F.when(with_fraction, F.concat(whole, fraction)).otherwise(whole))


def parse_price_locale_aware(text: Column | str) -> Column:
    """Reads any common grouping: the last separator is the decimal mark only
    when one or two digits follow it, and all other separators are dropped.

    The text must be ASCII digits and separators, starting and ending with a
    digit. ``1.234,56``, ``1 234,56`` and ``1'234.56`` are 1234.56, ``1,234`` is
    1234 and ``12.5`` is 12.5.
    """
    t = F.col(text) if isinstance(text, str) else text
    valid = t.rlike(r"^[0-9]([0-9.,'٫ ]*[0-9])?\z")
    has_decimals = t.rlike(_SEP_CLASS + r"[0-9]{1,2}\z")
    whole = F.regexp_replace(F.regexp_replace(t, _SEP_CLASS + r"[0-9]{1,2}\z", ""), _SEP_CLASS, "")
    fraction = F.regexp_extract(t, _SEP_CLASS + r"([0-9]{1,2})\z", 1)
    number = F.when(has_decimals, F.concat(whole, F.lit("."), fraction)).otherwise(
        F.regexp_replace(t, _SEP_CLASS, "")
    )
    return F.when(valid, _cast_plain(number))
