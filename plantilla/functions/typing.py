"""Typing of raw text fields with Spark expressions.

Each parser returns a pair ``(value, failed)``: ``value`` is the typed column
(NULL when the text cannot be typed) and ``failed`` is true when text was
present but unusable.  NULL text gives NULL and never fails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantilla.schema import DECIMAL, DECIMAL_BOUND

_INT_TEXT = r"^[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Day-first dates with one or two digit day and month and a four-digit year.
_DAY_FIRST = [r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z", r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})\z"]
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"


def _failed(text: Column, value: Column) -> Column:
    return text.isNotNull() & value.isNull()


def parse_int(text: Column) -> tuple[Column, Column]:
    """Optional sign and ASCII digits, to int; overflow fails."""
    value = F.when(text.rlike(_INT_TEXT), text.try_cast("int"))
    return value, _failed(text, value)


def parse_decimal2(text: Column) -> tuple[Column, Column]:
    """Optional sign, digits, optional point and digits, rounded half away from zero
    to two places; the rounded absolute value must stay below ``DECIMAL_BOUND``."""
    wide = F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("decimal(38,2)"))
    value = F.when(F.abs(wide) < F.lit(DECIMAL_BOUND), wide.cast(DECIMAL))
    return value, _failed(text, value)


def _ymd(year: Column, month: Column, day: Column) -> Column:
    return F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-M-d")


def parse_signing_date(text: Column) -> tuple[Column, Column]:
    """Day-first ``d/M/yyyy``, ``d-M-yyyy`` or ``d.M.yyyy``, or ISO ``yyyy-MM-dd``.
    Impossible calendar dates fail."""
    candidates = [
        F.when(text.rlike(p), _ymd(F.regexp_extract(text, p, 3), F.regexp_extract(text, p, 2), F.regexp_extract(text, p, 1)))
        for p in _DAY_FIRST
    ]
    candidates.append(
        F.when(text.rlike(_ISO), _ymd(F.regexp_extract(text, _ISO, 1), F.regexp_extract(text, _ISO, 2), F.regexp_extract(text, _ISO, 3)))
    )
    value = F.coalesce(*candidates)
    return value, _failed(text, value)


def bounded_text(text: Column, limit: int) -> tuple[Column, Column]:
    """Text kept as given; fails when longer than ``limit`` code points once
    trailing blanks are removed."""
    too_long = F.length(F.rtrim(text)) > F.lit(limit)
    value = F.when(~too_long, text)
    return value, F.coalesce(too_long, F.lit(False))
