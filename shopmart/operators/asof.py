"""Joins on the latest earlier row, and on the version valid at a row's time.

``latest_before`` attaches to each row the newest row of another table at or before its time.

Both tables are merged in time order and the newest right row is carried forward, so the
work grows with the rows of both and never with their pairs.  The merge is done in time
slices: a slice starts with the row carried over from the slices before it, and no key, however
many rows it has, is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_DAYS = 7


def latest_before(
    left: DataFrame, right: DataFrame, key: str, ts: str, tie: str | None = None, slice_days: int = SLICE_DAYS
) -> DataFrame:
    """Left rows with the other columns of the right row that is the latest at or before ``ts``.

    Both tables have the columns ``key`` and ``ts``.  Of right rows equal in both, the one with the
    smallest ``tie`` counts (without ``tie``, the smallest in all columns).  Left rows with a NULL
    key or time, and those without an earlier right row, get NULLs.
    """
    added = [c for c in right.columns if c not in (key, ts, tie)]
    ranked = [tie] if tie else []
    values = F.struct(*[F.col(c) for c in [*ranked, *added]])
    slot = F.floor(F.unix_seconds(F.col(ts).cast("timestamp")) / F.lit(slice_days * 86400))

    found = (
        right.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
        .groupBy(F.col(key).alias("_key"), F.col(ts).alias("_ts"), slot.alias("_slot"))
        .agg(F.min(values).alias("_found"))
    )
    asked = left.select(
        F.col(key).alias("_key"), F.col(ts).alias("_ts"), slot.alias("_slot"),
        F.struct(*[F.col(c) for c in left.columns]).alias("_row"),
    )
    known = asked.where(F.col("_key").isNotNull() & F.col("_ts").isNotNull())

    merged = found.withColumn("_row", _null(asked, "_row")).unionByName(
        known.withColumn("_found", _null(found, "_found"))
    ).unionByName(_carried(found, known).withColumn("_row", _null(asked, "_row")))
    # At equal times the right row comes first; carried rows have no time and lead their slice.
    order = Window.partitionBy("_key", "_slot").orderBy(
        F.col("_ts").asc_nulls_first(), F.col("_row").isNotNull()
    )
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = merged.withColumn("_found", F.last("_found", ignorenulls=True).over(so_far)).where(F.col("_row").isNotNull())
    unknown = asked.where(F.col("_key").isNull() | F.col("_ts").isNull()).withColumn("_found", _null(found, "_found"))
    return matched.select("_row", "_found").unionByName(unknown.select("_row", "_found")).select(
        *[F.col(f"_row.{c}").alias(c) for c in left.columns], *[F.col(f"_found.{c}").alias(c) for c in added]
    )


def _carried(found: DataFrame, known: DataFrame) -> DataFrame:
    """For each slice that is asked about, the last right row of the slices before it.

    Works on one row per key and slice.
    """
    last = found.groupBy("_key", "_slot").agg(F.max_by("_found", "_ts").alias("_last"))
    slots = last.withColumn("_asked", F.lit(False)).unionByName(
        known.select("_key", "_slot").distinct().withColumns({"_last": _null(found, "_found"), "_asked": F.lit(True)})
    )
    earlier = Window.partitionBy("_key").orderBy("_slot").rangeBetween(Window.unboundedPreceding, -1)
    carried = slots.withColumn("_found", F.last("_last", ignorenulls=True).over(earlier))
    return carried.where(F.col("_asked") & F.col("_found").isNotNull()).select(
        "_key", F.lit(None).cast(found.schema["_ts"].dataType).alias("_ts"), "_slot", "_found"
    )


def _null(frame: DataFrame, column: str) -> Column:
    return F.lit(None).cast(frame.schema[column].dataType)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    ts: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Left rows with the other columns of the version that covers ``ts``, or NULLs.

    ``right`` holds versions ``[valid_from, valid_to)`` per key that do not overlap; an open
    version has no ``valid_to``.
    """
    names = [c for c in right.columns if c not in (right_key, valid_from, valid_to)]
    versions = right.select(
        F.col(right_key).alias(left_key), F.col(valid_from).alias(ts), F.col(valid_to).alias("_until"), *names
    )
    valid = F.col("_until").isNull() | (F.col(ts) < F.col("_until"))
    return latest_before(left, versions, left_key, ts).select(
        *left.columns, *[F.when(valid, F.col(c)).alias(c) for c in names]
    )
