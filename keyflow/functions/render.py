"""Text lines for print-like sinks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_text(c: Column) -> Column:
    """The value as text, with null written as the four letters null."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def kv_line(key: Column, value: Column) -> Column:
    """'key:value', nulls written as null."""
    return F.concat(null_text(key), F.lit(":"), null_text(value))


def five_decimals(x: Column) -> Column:
    """Fixed five decimals, half-up from the exact double, '.' as the point."""
    size = F.abs(x)
    whole = F.floor(size * 100_000)
    # Twice the scaled value against the odd number halfway, in two parts whose products are exact.
    spread = size * 134_217_729.0
    high = spread - (spread - size)
    above = (high * 200_000 - (2 * whole + 1)) + (size - high) * 200_000
    n = whole + F.when(above >= 0, 1).otherwise(0)
    digits = F.concat(F.floor(n / 100_000).cast("string"), F.lit("."), F.lpad((n % 100_000).cast("string"), 5, "0"))
    signed = F.concat(F.when(x < 0, "-").otherwise(""), digits)
    return F.when(size < 1e9, signed).otherwise(F.format_string("%.5f", x))
