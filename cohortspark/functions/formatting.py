"""Number formatting and exact rounding for report cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_decimal(col) -> Column:
    """Fixed-point text with one decimal, rounding the double's exact binary value half to even.

    ``format_number`` with a pattern formats like Python's ``'%.1f'``: 6.25 gives 6.2, 0.15 gives 0.1.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.call_function("format_number", c.cast("double"), F.lit("0.0"))


def count_and_percent(n, total) -> Column:
    """``'n (p.p%)'`` with p = 100 n / total, 0 when the total is 0."""
    n = F.col(n) if isinstance(n, str) else n
    total = F.col(total) if isinstance(total, str) else total
    pct = F.coalesce(F.try_divide(n.cast("double") * 100.0, total.cast("double")), F.lit(0.0))
    return F.concat(n.cast("bigint").cast("string"), F.lit(" ("), one_decimal(pct), F.lit("%)"))


def percent_half_even(n, total, decimals: int = 2) -> Column:
    """100 n / total rounded half to even on the exact rational value; 0 when total is 0.

    Integer arithmetic keeps the rounding exact: no binary double sits between the value and its
    rounding.
    """
    n = (F.col(n) if isinstance(n, str) else n).cast("long")
    total = (F.col(total) if isinstance(total, str) else total).cast("long")
    scale = 100 * 10**decimals
    scaled = n * F.lit(scale)
    r = F.when(total > 0, scaled % total)
    q = ((scaled - r) / total).cast("long")
    rounded = (
        F.when(r * 2 > total, q + 1)
        .when((r * 2 == total) & (q % 2 == 1), q + 1)
        .otherwise(q)
    )
    return F.when(total > 0, rounded.cast("double") / F.lit(float(10**decimals))).otherwise(F.lit(0.0))
