"""Scalar column expressions used across staging, loads and views.

Every function returns a Spark ``Column`` built from JVM-side built-ins, so
the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The source marks a missing 64-bit duration with the smallest 64-bit integer.
MISSING_NANOS = -9223372036854775808

# Outcome buckets of the raw status text, matched first to last, case-sensitive.
DNS_STATUSES = ("Did not start", "DNS")
DSQ_STATUSES = ("Disqualified", "DSQ", "Excluded")
FINISHED_STATUSES = ("Finished",)
FINISHED_PATTERN = "+%Lap%"

# Text the extractor writes for a missing value.
MISSING_TEXT = "nan"

# Car numbers: optional sign and digits, with surrounding white space allowed.
CAR_NUMBER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: str | Column) -> Column:
    """Not NULL and not the stringified missing value ``'nan'``."""
    c = col(c)
    return c.isNotNull() & (c != F.lit(MISSING_TEXT))


def sentinel_to_null(c: str | Column) -> Column:
    """NULL in place of the missing-duration sentinel."""
    c = col(c)
    return F.when(c != F.lit(MISSING_NANOS), c)


def nanos_to_seconds(c: str | Column) -> Column:
    """Exact nanoseconds-to-seconds as decimal(19,9); the sentinel becomes NULL."""
    nanos = sentinel_to_null(c).cast("decimal(19,0)")
    return (nanos * F.lit(Decimal("0.000000001"))).cast("decimal(19,9)")


def nan_to_null(c: str | Column) -> Column:
    """A floating NaN read as SQL NULL."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def round_to_smallint(c: str | Column) -> Column:
    """A float place or lap count rounded half to even; NULL or NaN gives NULL."""
    return F.bround(nan_to_null(c), 0).cast("smallint")


def round_points(c: str | Column, precision: int = 5) -> Column:
    """Points rounded half away from zero to two places."""
    return F.round(nan_to_null(c), 2).cast(f"decimal({precision},2)")


def car_number_is_valid(c: str | Column) -> Column:
    """Whether the car-number text reads as an integer within smallint range."""
    return parse_car_number(c).isNotNull()


def parse_car_number(c: str | Column) -> Column:
    """The car number as smallint, or NULL when the text is not a readable integer."""
    digits = F.regexp_extract(col(c), CAR_NUMBER_PATTERN, 1)
    return F.when(col(c).rlike(CAR_NUMBER_PATTERN), digits.try_cast("smallint"))


def outcome_bucket(status: str | Column,
                   finished: tuple[str, ...] = FINISHED_STATUSES) -> Column:
    """Classify the raw status text: NULL, 'dns', 'dsq', 'finished' or 'dnf'."""
    s = col(status)
    return (F.when(s.isNull() | (s == F.lit("")), F.lit(None).cast("string"))
            .when(s.isin(*DNS_STATUSES), F.lit("dns"))
            .when(s.isin(*DSQ_STATUSES), F.lit("dsq"))
            .when(s.isin(*finished) | s.like(FINISHED_PATTERN), F.lit("finished"))
            .otherwise(F.lit("dnf")))


def utc_instant(c: str | Column) -> Column:
    """A naive UTC wall-clock timestamp as an instant (the session runs in UTC)."""
    return col(c).cast("timestamp")


def full_name(first: str | Column, last: str | Column) -> Column:
    """'first last'; NULL when either part is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def short_text(c: str | Column, length: int = 50) -> Column:
    """The first ``length`` characters."""
    return F.substring(col(c), 1, length)


def date_key(d: str | Column) -> Column:
    """A date (or the UTC date of a timestamp) as a yyyymmdd integer."""
    d = F.to_date(col(d))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def padded_day_name(d: str | Column) -> Column:
    """English day name, blank-padded to nine characters."""
    return F.rpad(F.date_format(col(d), "EEEE"), 9, " ")


def padded_month_name(d: str | Column) -> Column:
    """English month name, blank-padded to nine characters."""
    return F.rpad(F.date_format(col(d), "MMMM"), 9, " ")


def is_weekend_day(d: str | Column) -> Column:
    """Saturday or Sunday (Spark numbers Sunday 1 and Saturday 7)."""
    return F.dayofweek(col(d)).isin(1, 7)


def guarded_ratio(points: str | Column, price: str | Column, precision: int = 6) -> Column:
    """Points per million rounded to two places; NULL for a NULL or zero price."""
    p = col(price)
    return F.when(p.isNotNull() & (p != 0), col(points) / p).cast(f"decimal({precision},2)")


def value_tier(points: str | Column, price: str | Column,
               undervalued_above: int = 20, fair_above: int = 10) -> Column:
    """Value tier from the unrounded points-per-million ratio."""
    p, t = col(price), col(points)
    ratio = t / p
    return (F.when(p.isNull() | (p == 0), F.lit("No price"))
            .when(ratio > undervalued_above, F.lit("Undervalued"))
            .when(ratio > fair_above, F.lit("Fair value"))
            .otherwise(F.lit("Overvalued")))


def exact_mean(total: str | Column, count: str | Column, precision: int = 6) -> Column:
    """An exact decimal mean ``total / count`` rounded once to two places; NULL for no rows."""
    n = col(count)
    return F.when(n > 0, col(total).cast("decimal(20,2)") / n).cast(f"decimal({precision},2)")
