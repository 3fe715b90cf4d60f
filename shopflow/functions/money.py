"""Amounts of money of any size, held in parts so that adding them never fails.

An amount is a struct: ``low`` holds dollars and cents below ``PART``, ``high`` how
many times ``PART`` comes on top, and ``huge`` amounts of 10^50 and more, to the
precision of a DOUBLE. Everything below that is exact. The value is the sum of the
parts. Usual amounts only use ``low``; the others keep one absurd price in the data
from ending every job that adds up sales.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "struct<huge: double, high: decimal(38,0), low: decimal(38,2)>"
PART_DIGITS = 24

# Digits that the long multiplication takes at a time and keeps of its result.
GROUP_DIGITS, KEPT_DIGITS, CARRY_DIGITS = 4, 60, 34
HIGH_DIGITS = 26


def _part() -> Column:
    return F.expr(f"cast('1{'0' * PART_DIGITS}' as decimal(25,0))")


def _parts(huge: Column | None = None, high: Column | None = None, low: Column | None = None) -> Column:
    given = {"huge": huge, "high": high, "low": low}
    return F.struct(*[(F.lit(0) if part is None else part).alias(name) for name, part in given.items()]).cast(MONEY)


def _settled(huge: Column, high: Column, low: Column) -> Column:
    """An amount with ``low`` between 0 and ``PART``, so that amounts compare by
    their parts in turn. NULL where ``low`` is."""
    inside = F.pmod(low, _part())
    return F.when((low >= 0) & (low < _part()), _parts(huge, high, low)).when(
        low.isNotNull(), _parts(huge, high + ((low - inside) / _part()).cast("decimal(38,0)"), inside))


def money(dollars: Column) -> Column:
    """A DECIMAL below ``PART`` as an amount."""
    return F.when(dollars.isNotNull(), _parts(low=dollars))


def money_from_double(dollars: Column) -> Column:
    """A published DOUBLE as an amount, rounded to cents below ``PART``."""
    return F.when(F.abs(dollars) < float(10**PART_DIGITS), _parts(low=dollars.try_cast("decimal(38,2)"))).when(
        dollars.isNotNull(), _parts(huge=dollars))


def sum_money(amount: str) -> Column:
    """The sum of a column of amounts in a group; NULL if it has none."""
    return _settled(F.sum(f"{amount}.huge"), F.sum(f"{amount}.high"), F.sum(f"{amount}.low"))


def times(amount: str, number: Column) -> Column:
    """A column of amounts a whole number of times, up to 10^12."""
    number = number.cast("decimal(12,0)")
    return _settled(F.col(f"{amount}.huge") * number.cast("double"), (F.col(f"{amount}.high") * number).cast("decimal(38,0)"),
                    F.col(f"{amount}.low").cast("decimal(26,2)") * number)


def minus(a: str, b: str) -> Column:
    """The difference of two columns of amounts."""
    return _settled(*[F.col(f"{a}.{part}") - F.col(f"{b}.{part}") for part in ("huge", "high", "low")])


def dollars(amount: str) -> Column:
    """A column of amounts as the nearest DOUBLE."""
    huge, high, low = (F.col(f"{amount}.{part}") for part in ("huge", "high", "low"))
    exact = (high.cast("decimal(12,0)") * _part() + low).cast("decimal(38,2)").cast("double")
    rough = huge + high.cast("double") * float(10**PART_DIGITS) + low.cast("double")
    return (F.when((high == 0) & (huge == 0), low.cast("double"))
            .when((F.abs(high) < 10**11) & (huge == 0), exact).otherwise(rough))


def long_product(number: Column, factor: Column, decimals: int) -> Column:
    """``number x factor / 10^decimals`` as an amount, half a cent rounded away from
    zero, for a plain number as text, of any length, and a whole factor of up to
    33 digits.

    A multiplication by hand: the number is taken four digits at a time from its
    end, what exceeds four digits is carried on, and of the digits left behind
    only the first sixty are kept, more than an exact amount has. What the steps
    need is handed on with the result so far: a column named inside them could be
    taken for a new one of the same name in the surrounding select.
    """
    point = F.instr(number, ".")
    scale = F.when(point > 0, F.length(number) - point).otherwise(0) + decimals
    digits = F.translate(number, ".", "")
    size = F.ceil(F.length(digits) / GROUP_DIGITS).cast("int") * GROUP_DIGITS
    groups = F.reverse(F.regexp_extract_all(F.lpad(digits, size, F.lit("0")), F.lit(f"([0-9]{{{GROUP_DIGITS}}})"), 1))

    fixed = {"size": size, "scale": scale, "factor": factor.cast("decimal(33,0)")}

    def step(done: Column, group: Column) -> Column:
        product = (group.cast("decimal(4,0)") * F.abs(done["factor"]) + done["carry"]).cast("decimal(38,0)")
        text = F.lpad(product.cast("string"), CARRY_DIGITS + GROUP_DIGITS, "0")
        return F.struct(F.substring(text, 1, CARRY_DIGITS).cast("decimal(38,0)").alias("carry"),
                        F.substring(F.concat(F.substring(text, CARRY_DIGITS + 1, GROUP_DIGITS), done["digits"]), 1, KEPT_DIGITS).alias("digits"),
                        *[done[name].alias(name) for name in fixed])

    def finish(done: Column) -> Column:
        text = F.concat(F.lpad(done["carry"].cast("string"), CARRY_DIGITS, "0"), done["digits"])
        dropped = done["size"] - F.length(done["digits"])
        whole = F.length(text) + dropped - done["scale"]
        padded = F.concat(text, F.lit("000"))
        high = F.substring(padded, F.lit(1), whole - PART_DIGITS)
        low = F.concat(F.substring(padded, whole - PART_DIGITS + 1, F.lit(PART_DIGITS)), F.lit("."), F.substring(padded, whole + 1, F.lit(2)))
        half = F.when(F.substring(padded, whole + 3, F.lit(1)) >= "5", F.lit("0.01")).otherwise("0").cast("decimal(3,2)")
        exact = ((dropped == 0) | (whole + 3 <= F.length(text))) & (F.length(F.ltrim(high, F.lit("0"))) <= HIGH_DIGITS)
        sign = F.signum(done["factor"]).cast("decimal(1,0)")
        rough = F.concat(text, F.lit("E"), dropped - done["scale"]).cast("double") * sign.cast("double")
        return F.when(exact, _parts(high=high.cast("decimal(38,0)") * sign, low=(low.cast("decimal(26,2)") + half) * sign)).otherwise(_parts(huge=rough))

    start = F.struct(F.lit(0).cast("decimal(38,0)").alias("carry"), F.lit("").alias("digits"),
                     *[value.alias(name) for name, value in fixed.items()])
    return F.aggregate(groups, start, step, finish)
