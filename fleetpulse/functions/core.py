"""Column helpers shared by the operators. All return JVM-side Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minutes_crossed(start, end) -> Column:
    """Minute boundaries crossed from start to end: 00:00:59 -> 00:01:00 counts one minute."""
    return (F.floor(F.unix_seconds(col(end)) / 60) - F.floor(F.unix_seconds(col(start)) / 60)).cast("long")


def seconds_crossed(start, end) -> Column:
    """Second boundaries crossed from start to end."""
    return (F.unix_seconds(col(end)) - F.unix_seconds(col(start))).cast("long")


def hours_crossed(start, end) -> Column:
    return (F.floor(F.unix_seconds(col(end)) / 3600) - F.floor(F.unix_seconds(col(start)) / 3600)).cast("long")


def idiv(a, b) -> Column:
    """Integer division truncating toward zero; null when the divisor is 0 or null."""
    a, b = col(a).cast("long"), col(b).cast("long")
    return F.when(b != 0, F.call_function("div", a, b))


def dec(c, scale: int, precision: int = 38) -> Column:
    """Exact decimal of a numeric column rounded half away from zero to `scale` places."""
    return F.round(col(c).cast(f"decimal(38,{max(scale, 10)})"), scale).cast(f"decimal({precision},{scale})")


def ratio(num, den, scale: int, precision: int = 38) -> Column:
    """num / den as a decimal rounded once, half away from zero.

    Null when den is 0 or null, and when the quotient has more digits than `precision` allows, so one odd row doesn't stop
    a report. A decimal quotient keeps few places, and rounding it again can be off by one. So the whole part and the kept
    places are divided out without remainder, and the last remainder alone decides the rounding.
    """
    n = col(num).cast("decimal(38,6)")
    d = col(den).cast("decimal(38,6)")
    rest = F.try_mod(n, d)
    scaled = rest * F.lit(10**scale).cast("decimal(12,0)")
    last = F.try_mod(scaled, d)
    units = F.try_divide(scaled - last, d)
    away = F.when(F.abs(last) * 2 >= F.abs(d), F.signum(last) * F.signum(d)).otherwise(0).cast("decimal(1,0)")
    unit = F.lit(f"1e-{scale}").cast(f"decimal({scale + 1},{scale})")
    value = F.try_divide(n - rest, d) + (units + away).cast("decimal(20,0)") * unit
    return F.when(d != 0, value.try_cast(f"decimal({precision},{scale})"))


def trimmed(c) -> Column:
    """Trailing spaces removed (names are landed right-padded)."""
    return F.rtrim(col(c))


def drive_of(path) -> Column:
    return F.upper(F.substring(col(path), 1, 2))


def null_safe_join(left, right, keys: list[str], how: str = "inner"):
    """Join on keys where null equals null, keeping one copy of each key column."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return left.join(right, cond, how)
