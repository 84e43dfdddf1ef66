"""Exactly rounded means and maxima for report measures.

``avg`` on decimals widens the scale to six places and the report then rounds
a second time, so a true mean of 1.784999 could print as 1.79.  These helpers
keep the exact sum in units of the output's last digit and round once, half
away from zero, with integer division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean(column: str, places: int, input_scale: int, out_type: str) -> Column:
    """Mean of the non-NULL values of ``column`` (a number with ``input_scale``
    decimals), rounded half away from zero to ``places`` decimals; NULL when the
    group has no values.  ``places`` must be at least ``input_scale``."""
    factor = 10**places
    units = f"cast(sum(cast(`{column}` as decimal(38,{input_scale})) * {factor}) as decimal(38,0))"
    return _rounded(units, f"count(`{column}`)", places, out_type)


def rounded_quotient(total: str, count: str, places: int, out_type: str) -> Column:
    """The mean of ``count`` values that add up to ``total``, both columns, rounded as
    by ``rounded_mean``; NULL when there are no values."""
    return _rounded(f"cast(`{total}` * {10**places} as decimal(38,0))", f"`{count}`", places, out_type)


def _rounded(units: str, count: str, places: int, out_type: str) -> Column:
    n = f"cast({count} as decimal(38,0))"
    whole = f"sign({units}) * ((2 * abs({units}) + {n}) div (2 * {n}))"
    return F.expr(f"CASE WHEN {count} > 0 THEN cast(cast({whole} as decimal(38,0)) / {10 ** places} as {out_type}) END")


def rounded_max(column: str) -> Column:
    """Maximum rounded half away from zero to a whole number, as bigint."""
    return F.round(F.max(F.col(column)), 0).cast("bigint")
