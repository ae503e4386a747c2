"""Scalar column functions: brand from a link, weekend flag, elapsed days.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; ``register_functions`` also exposes the brand extraction to SQL as
``get_brand_name(STRING)``.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Brand in a page link: the text after the last "/brand/" that has a character
# before it and at least one after it on the same line, up to the end of that
# line.  Only a line feed ends a line; a carriage return is kept in the brand.
BRAND_PATTERN = r"(?s)^.*[^\n]/brand/([^\n]+)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def brand_name(link) -> Column:
    """Brand named in a link, or NULL when the link names none."""
    return F.nullif(F.regexp_extract(_col(link), BRAND_PATTERN, 1), F.lit(""))


def is_weekend(ts) -> Column:
    """True when the timestamp falls on a Saturday or Sunday (UTC)."""
    return F.dayofweek(F.to_date(_col(ts))).isin(1, 7)


def elapsed_days(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (not calendar days)."""
    return F.timestamp_diff("DAY", _col(start), _col(end))


def utc_date(ts) -> Column:
    return F.to_date(_col(ts))


def month_start(ts) -> Column:
    """First day of the UTC month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def register_functions(spark: SparkSession) -> None:
    """Make ``get_brand_name(link)`` callable from SQL in this session."""
    pattern = BRAND_PATTERN.replace("\\", "\\\\")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION get_brand_name(web_link STRING) "
        "RETURNS STRING RETURN "
        f"nullif(regexp_extract(web_link, '{pattern}', 1), '')"
    )
