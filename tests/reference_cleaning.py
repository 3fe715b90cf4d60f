"""A plain-Python statement of the event-log rules, line by line, used as
the brute-force reference for the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt
import json
import re

_LOOSE_TIME = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})")


def _reject_constant(name):
    raise ValueError(name)


def parse(line: str):
    """('blank'|'malformed'|'not_object'|'kept', value)."""
    text = line.strip()
    if not text:
        return "blank", None
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "malformed", None
    return ("kept", value) if isinstance(value, dict) else ("not_object", None)


def python_text(v) -> str:
    if isinstance(v, str):
        return v
    if v is None:
        return "None"
    if isinstance(v, bool):
        return "True" if v else "False"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def as_int(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v if -2**63 <= v < 2**63 else None
    if isinstance(v, float):
        i = int(v)
        return i if -2**63 <= i < 2**63 else None
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
        i = int(v)
        return i if -2**63 <= i < 2**63 else None
    return None


def pad_time(v):
    if isinstance(v, str):
        m = _LOOSE_TIME.fullmatch(v)
        if m:
            try:
                t = dt.datetime(*[int(g) for g in m.groups()])
            except ValueError:
                return v
            return t.strftime("%Y-%m-%d %H:%M:%S")
    return v


def drop_id(d):
    return {k: v for k, v in d.items() if k != "_id"}


def stringify(d):
    d = dict(d)
    for f in ("utm_source", "utm_medium"):
        if f in d and not isinstance(d[f], dict):
            d[f] = python_text(d[f])
    return d


def coerce(d):
    d = dict(d)
    for f in ("order_id", "recommendation_product_position"):
        if f in d and not isinstance(d[f], dict):
            d[f] = as_int(d[f])
    return d


def local_time(d):
    d = dict(d)
    if "local_time" in d:
        d["local_time"] = pad_time(d["local_time"])
    return d


def cart_options(d):
    d = dict(d)
    if isinstance(d.get("cart_products"), list):
        d["cart_products"] = [
            {**e, "option": []} if isinstance(e, dict) and "option" in e and not isinstance(e["option"], list) else e
            for e in d["cart_products"]
        ]
    return d


def wrap_options(d):
    d = dict(d)
    if "option" not in d:
        d["option"] = []
    elif not isinstance(d["option"], list):
        d["option"] = [d["option"]]
    return d


def clean(d):
    for step in (drop_id, stringify, coerce, local_time, cart_options, wrap_options):
        d = step(d)
    return d
