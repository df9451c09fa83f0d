"""Column expressions shared by the jobs.

Time windows follow the marketplace's reporting rule: "the last N days" starts at
midnight N days before the reporting date and has no upper bound, so rows dated later
(device clocks) still count. Timestamps are without time zone, so every bound is built
from a DATE literal cast to TIMESTAMP_NTZ, which is independent of the session zone and
is pushed down to the Parquet scan as a plain range filter.

Money is decimal throughout. Means that are shown rounded are computed exactly with
integer arithmetic and rounded half-to-even, as Python's `round` does on decimals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status and type values that the metrics compare exactly (case and spaces matter).
PAID = "PAID"
CONFIRMED = "CONFIRMED"
CANCELED = "CANCELED"
CHECKIN = "CHECKIN"
FINISHED = "FINISHED"
NPS_PARTNER = "NPS_PARTNER"

# Default reporting date of the jobs.
DEFAULT_AS_OF = dt.date(2025, 12, 31)


def to_date_value(value: dt.date | str | None) -> dt.date:
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def midnight(d: dt.date) -> Column:
    """TIMESTAMP_NTZ literal of midnight at the start of date `d`."""
    return F.lit(d).cast("timestamp_ntz")


def since(ts: str | Column, as_of: dt.date, days: int) -> Column:
    """`ts` on or after midnight of `as_of - days`, with no upper bound."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return col >= midnight(as_of - dt.timedelta(days=days))


def on_date(ts: str | Column, d: dt.date) -> Column:
    """`ts` falls on date `d` (a half-open range, so it prunes like any range filter)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return (col >= midnight(d)) & (col < midnight(d + dt.timedelta(days=1)))


def day_of(ts: str | Column) -> Column:
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def pct(part: Column, whole: Column) -> Column:
    """part / whole * 100 as a double; 0 when `whole` is 0 or null."""
    return F.coalesce(
        F.when(whole != 0, part.cast("double") / whole.cast("double") * F.lit(100.0)),
        F.lit(0.0),
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; 0 when the divisor is 0 or a side is null."""
    return F.coalesce(
        F.when(denominator != 0, numerator.cast("double") / denominator.cast("double")),
        F.lit(0.0),
    )


def round_half_even_ratio(numerator: Column, denominator: Column, scale: int = 1,
                          precision: int = 10) -> Column:
    """Exact numerator / denominator rounded half-to-even to `scale` decimals.

    Both arguments are integral and the denominator is a positive count. The quotient is
    never formed in floating point: with n = numerator * 10^scale, r = n mod d (in 0..d-1)
    and q = (n - r) / d, the result is q, or q + 1 when 2r > d, or when 2r = d and q is
    odd. Null when d is 0.
    """
    n = numerator.cast("long") * F.lit(10 ** scale)
    d = denominator.cast("long")
    r = F.pmod(n, d)
    q = ((n - r).cast("decimal(38,0)") / d.cast("decimal(38,0)")).cast("long")
    rounded = (F.when(r * 2 > d, q + 1)
               .when((r * 2 == d) & (F.pmod(q, F.lit(2)) == 1), q + 1)
               .otherwise(q))
    out = (rounded.cast("decimal(38,0)") / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")
    return F.when(d > 0, out)


def zero_dec(precision: int, scale: int) -> Column:
    return F.lit(0).cast(f"decimal({precision},{scale})")
