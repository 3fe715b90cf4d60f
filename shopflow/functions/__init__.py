"""Column expressions shared by the jobs: surrogate keys, price parsing,
alloy naming and UTC calendar fields. Each returns a ``Column`` built from
Spark's built-in functions, so it stays inside whole-stage code generation."""

from shopflow.functions.alloys import conform_alloy
from shopflow.functions.calendar import utc_date
from shopflow.functions.keys import surrogate_key
from shopflow.functions.prices import parse_price, parse_price_locale_aware

__all__ = [
    "conform_alloy",
    "parse_price",
    "parse_price_locale_aware",
    "surrogate_key",
    "utc_date",
]
