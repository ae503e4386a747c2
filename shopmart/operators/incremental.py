"""Incremental-load building blocks: latest delivery, lookback, keyed merges.

``merge`` has the row semantics of a SQL ``MERGE`` on a key:

* a batch row whose key equals that of a matchable target row replaces that
  row in every batch column; columns only the target has keep their value;
* other batch rows are inserted; columns only the target has are NULL there;
* target rows are never deleted; columns only the batch has are appended and
  read NULL on untouched rows;
* NULL keys never match.

With a ``bound``, only target rows with ``ts_col >= bound`` can match, which
keeps the merge from scanning old history; a batch row whose stored copy is
older than the bound is inserted again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per key: the one with the largest ``order_col``.

    Rows equal in key and ``order_col`` must be copies of each other.  The
    ``row_number() = 1`` filter lets Spark cut each group before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


# Parts that the rows of one day are dealt into, so that a heavy day does not meet in one task.
PARTS_PER_DAY = 16


def place_of(ts_col: str, group_col: str) -> Column:
    """Where a row is dealt to: the UTC day of ``ts_col`` and, within it, one of a few parts by ``group_col``."""
    # NULL counts as a day of its own, before all others.
    day = F.coalesce(F.datediff(F.col(ts_col), F.lit("1970-01-01")), F.lit(-(10**7))).cast("bigint")
    return day * PARTS_PER_DAY + F.pmod(F.hash(group_col), F.lit(PARTS_PER_DAY))


def latest_per_key_by_day(
    df: DataFrame, key: str, order_col: str, ts_col: str, group_col: str, day_col: str
) -> DataFrame:
    """``latest_per_key`` with the rows dealt and sorted by the UTC day of ``ts_col``, ready to be stored by day.

    The day is added as ``day_col``; its order saves the writer a second sort of whole rows.

    A key normally has one day and one ``group_col`` in all its rows.  Then its rows meet in one task
    of that day, and whole rows are shuffled once for both the choice and the write; rows of a group
    stay together, which compresses well.  Whether some keys have moved is looked up first, in a pass
    over keys and places; such keys are settled among themselves.
    """
    place = place_of(ts_col, group_col)
    moved = (
        df.groupBy(F.col(key).alias("_moved"))
        .agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
        .where("_first <> _last")
        .select("_moved")
    )
    if not moved.isEmpty():
        is_moved = F.col(key).eqNullSafe(F.col("_moved"))
        settled = latest_per_key(df.join(moved, is_moved, "left_semi"), key, order_col)
        df = df.join(moved, is_moved, "left_anti").unionByName(settled)
    return _first_in_place(df, key, [order_col], ts_col, group_col, day_col)


def _first_in_place(
    df: DataFrame, key: str, order_cols: list[str], ts_col: str, group_col: str, day_col: str, also=None
) -> DataFrame:
    """The row of each key and place with the largest ``order_cols``, and every row for which ``also`` is true."""
    w = Window.partitionBy(day_col, "_place", key).orderBy(*[F.col(c).desc() for c in order_cols])
    chosen = F.col("_rn") == 1
    return (
        df.withColumn("_place", place_of(ts_col, group_col))
        .withColumn(day_col, F.to_date(ts_col))
        .repartition("_place")
        .withColumn("_rn", F.row_number().over(w))
        .where(chosen if also is None else chosen | also)
        .drop("_rn", "_place")
    )


def earliest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(F.col(order_col).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def lookback_filter(source: DataFrame, ts_col: str, cutoff) -> DataFrame:
    """Rows strictly newer than ``cutoff`` (a literal, so it reaches the scan)."""
    return source.where(F.col(ts_col) > F.lit(cutoff).cast("timestamp_ntz"))


def assert_unique_keys(batch: DataFrame, key: str) -> None:
    """Raise when several batch rows share a key (they would all match one
    target row)."""
    dup = (
        batch.where(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .where(F.col("count") > 1)
        .limit(1)
        .collect()
    )
    if dup:
        raise ValueError(f"several batch rows have {key} = {dup[0][0]}")


def _matchable(target: DataFrame, ts_col: str | None, bound) -> Column:
    if bound is None:
        return F.lit(True)
    return F.coalesce(F.col(ts_col) >= F.lit(bound).cast("timestamp_ntz"), F.lit(False))


def merge(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    ts_col: str | None = None,
    bound=None,
) -> DataFrame:
    """The target after merging ``batch`` on ``key`` (see module notes)."""
    t_cols = target.columns
    b_cols = batch.columns
    cols = t_cols + [c for c in b_cols if c not in t_cols]
    b = batch.select(*[F.col(c).alias(f"_b_{c}") for c in b_cols], F.lit(True).alias("_from_batch"))

    can_match = _matchable(target, ts_col, bound)
    fixed = target.where(~can_match).select(
        *[F.col(c) if c in t_cols else F.lit(None).cast(batch.schema[c].dataType).alias(c) for c in cols]
    )
    # One full join replaces and inserts at once, so each side is shuffled once.
    joined = target.where(can_match).join(b, F.col(key) == F.col(f"_b_{key}"), "full")
    merged = joined.select(
        *[
            (F.when(F.col("_from_batch"), F.col(f"_b_{c}")).otherwise(F.col(c)) if c in b_cols else F.col(c)).alias(c)
            if c in t_cols
            else F.col(f"_b_{c}").alias(c)
            for c in cols
        ]
    )
    return fixed.unionByName(merged)


def merge_by_day(
    target: DataFrame, rows: DataFrame, key: str, order_col: str, ts_col: str, bound, group_col: str, day_col: str
) -> DataFrame:
    """``merge`` of the latest of ``rows`` per key, dealt and sorted by day like ``latest_per_key_by_day``.

    Whole rows are shuffled once for the choice, the merge and the write.  All rows that share a key
    must have one day and one ``group_col``, at most one matchable target row may hold a key, and
    ``rows`` must have every column of the target; ``order_col`` is left out of the result.
    """
    can_match = _matchable(target, ts_col, bound) & F.col(key).isNotNull()
    # Rows to merge come before the stored row of their key; stored rows that cannot match all stay.
    stored = target.withColumn("_rank", F.when(can_match, 1).otherwise(0))
    both = stored.unionByName(rows.withColumn("_rank", F.lit(2)), allowMissingColumns=True)
    merged = _first_in_place(
        both, key, ["_rank", order_col], ts_col, group_col, day_col, also=F.col("_rank") == 0
    )
    return merged.drop("_rank", order_col)


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Unbounded keyed upsert: every target row can match."""
    return merge(target, batch, key)


def newer_wins(target: DataFrame, batch: DataFrame, key: str, version_col: str) -> DataFrame:
    """Keyed upsert where a batch row replaces the stored row only if its
    ``version_col`` is not older; applying a batch twice changes nothing and
    batches may arrive in any order."""
    both = target.select(*target.columns, F.lit(0).alias("_side")).unionByName(
        batch.select(*target.columns, F.lit(1).alias("_side"))
    )
    w = Window.partitionBy(key).orderBy(F.col(version_col).desc(), F.col("_side").desc())
    return both.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "_side")
