"""Warehouse surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*cols: Column | str) -> Column:
    """Lowercase hex MD5 of the fields' texts joined by ``-``, NULL as ``''``.

    A NULL and an empty string therefore share a key, and a two-field key of
    two NULLs hashes ``-``. ``concat_ws`` alone would skip NULLs, so every field
    is coalesced first.
    """
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit(""))
             for c in cols]
    text = parts[0] if len(parts) == 1 else F.concat_ws("-", *parts)
    return F.md5(text)
