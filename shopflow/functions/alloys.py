"""Conforming alloy codes to display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_ALLOY = "unknown"


def conform_alloy(code: Column | str) -> Column:
    """The shop's fixed alloy rule.

    NULL or ``''`` gives ``'unknown'``. Without an ASCII digit, ``_`` and ``-``
    become spaces. Otherwise, with the first digit at 1-based position p, keep
    the first ``max(1, p - 2)`` characters with ``_`` and ``-`` as spaces, then
    one space and the first run of digits: ``white_585`` is ``white 585``,
    ``gold585`` is ``gol 585`` and ``14K Gold`` is ``1 14``. Case, other white
    space and non-ASCII letters are kept.
    """
    c = F.col(code) if isinstance(code, str) else code
    first_digit = F.regexp_instr(c, F.lit("[0-9]"))
    with_number = F.concat(
        F.translate(F.substring(c, F.lit(1), F.greatest(F.lit(1), first_digit - 2)), "_-", "  "),
        F.lit(" "),
        F.regexp_extract(c, "[0-9]+", 0),
    )
    return (
        F.when(c.isNull() | (c == ""), F.lit(UNKNOWN_ALLOY))
        .when(first_digit > 0, with_number)
        .otherwise(F.translate(c, "_-", "  "))
    )
