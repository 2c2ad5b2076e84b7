"""Numeric parsing and rounding that match the published values exactly."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def round_exact(c: Column, places: int = 2) -> Column:
    """Round the exact binary value of a double, exact ties to even.

    Spark's round() and bround() work on the decimal expansion and disagree with
    published values such as 2.675 -> 2.67; formatting with a fixed pattern rounds
    the binary value itself.
    """
    pattern = "0." + "0" * places
    return F.call_function("format_number", c, F.lit(pattern)).try_cast("double")


def r2(c: Column) -> Column:
    return round_exact(c, 2)


def r4(c: Column) -> Column:
    return round_exact(c, 4)


def round_scaled_even(c: Column, places: int = 2) -> Column:
    """x * 10^p rounded to the nearest integer, ties to even, then scaled back."""
    k = 10 ** places
    return F.rint(c * F.lit(k)) / F.lit(float(k))


def to_double(c: Column) -> Column:
    """A statistic cell as a double: '%' dropped, unparsable text null."""
    return F.replace(F.trim(c), F.lit("%"), F.lit("")).try_cast("double")


def to_int(c: Column) -> Column:
    return F.replace(F.trim(c), F.lit("%"), F.lit("")).try_cast("int")


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def zero_if_missing(c: Column) -> Column:
    """Null or NaN counts as 0 in career sums."""
    return F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(0.0))


def clock_seconds(c: Column) -> Column:
    """'m:ss' as 60*m + s, from the first and last parts; null when unparsable."""
    parts = F.split(F.trim(c), ":")
    m = F.get(parts, 0).try_cast("int")
    s = F.element_at(parts, -1).try_cast("int")
    return F.when(F.trim(c).contains(":"), m * 60 + s)


def control_seconds(c: Column) -> Column:
    """Control time: 'm:ss' in seconds; text without a colon counts as 0."""
    return F.when(c.isNull(), F.lit(None).cast("int")).when(F.trim(c).contains(":"), clock_seconds(c)).otherwise(F.lit(0))
