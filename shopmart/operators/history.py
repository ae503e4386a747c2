"""Type-2 history (slowly changing dimension) of a keyed table.

A history row is one version of a key: the tracked values plus ``scd_id``,
``updated_at``, ``valid_from`` and ``valid_to`` (NULL while current).  A run
compares the current state with the open versions on the key: a key whose
tracked values differ (NULL equal to NULL, text compared exactly) has its open
version closed at the run time and a new version opened; a key seen for the
first time opens a version; unchanged keys and keys missing from the current
state are left as they are.  The run is one full outer join of the open versions and the
current state followed by an explode, so closed versions take no part in it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HISTORY_COLUMNS = ("scd_id", "updated_at", "valid_from", "valid_to")

# What a run did with a version: closed it, opened it or kept it open.
OUTCOME = "_outcome"
CLOSED, OPENED, KEPT = "closed", "opened", "kept"


def scd_id(key: str, valid_from: Column) -> Column:
    """Version id: a hash of the key and the version start."""
    return F.md5(F.concat_ws("|", F.col(key).cast("string"), valid_from.cast("string")))


def open_versions(current: DataFrame, key: str, check_cols, run_at) -> DataFrame:
    ts = F.lit(run_at).cast("timestamp_ntz")
    return current.select(
        key,
        *check_cols,
        scd_id(key, ts).alias("scd_id"),
        ts.alias("updated_at"),
        ts.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )


def classify(history: DataFrame, current: DataFrame, key: str, check_cols) -> DataFrame:
    """Join open versions with the current state; label each key
    ``new``, ``changed``, ``unchanged`` or ``missing``."""
    cur = current.dropDuplicates([key]).select(
        F.col(key).alias("_k"), *[F.col(c).alias(f"_cur_{c}") for c in check_cols]
    )
    opened = history.where(F.col("valid_to").isNull())
    joined = opened.join(cur, F.col(key) == F.col("_k"), "full_outer")
    same = reduce(
        lambda a, b: a & b,
        [F.col(c).eqNullSafe(F.col(f"_cur_{c}")) for c in check_cols],
    )
    change = (
        F.when(F.col(key).isNull(), "new")
        .when(F.col("_k").isNull(), "missing")
        .when(same, "unchanged")
        .otherwise("changed")
    )
    return joined.withColumn("_change", change)


def advance(opened: DataFrame | None, current: DataFrame, key: str, check_cols, run_at) -> DataFrame:
    """What a run at ``run_at`` over ``current`` makes of the open versions ``opened``.

    Returns those versions, closed ones with their end, and the new ones; ``_outcome`` tells
    them apart.
    """
    check_cols = list(check_cols)
    if opened is None:
        started = open_versions(current.dropDuplicates([key]), key, check_cols, run_at)
        return started.withColumn(OUTCOME, F.lit(OPENED))
    cols = [key, *check_cols, *HISTORY_COLUMNS]
    labelled = classify(opened, current, key, check_cols)
    ts = F.lit(run_at).cast("timestamp_ntz")
    kept = F.struct(*[F.col(c).alias(c) for c in cols], F.lit(KEPT).alias(OUTCOME))
    ended = F.struct(
        *[F.col(c).alias(c) for c in cols if c != "valid_to"], ts.alias("valid_to"), F.lit(CLOSED).alias(OUTCOME)
    )
    started = F.struct(
        F.col("_k").alias(key),
        *[F.col(f"_cur_{c}").alias(c) for c in check_cols],
        scd_id("_k", ts).alias("scd_id"),
        ts.alias("updated_at"),
        ts.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(OPENED).alias(OUTCOME),
    )
    versions = F.when(F.col("_change") == "new", F.array(started)).when(
        F.col("_change") == "changed", F.array(ended, started)
    ).otherwise(F.array(kept))
    return labelled.select(F.explode(versions).alias("v")).select(
        *[F.col(f"v.{c}").alias(c) for c in [*cols, OUTCOME]]
    )


def scd2(history: DataFrame | None, current: DataFrame, key: str, check_cols, run_at) -> DataFrame:
    """The history after one run at ``run_at`` over ``current``."""
    if history is None:
        return advance(None, current, key, check_cols, run_at).drop(OUTCOME)
    closed = history.where(F.col("valid_to").isNotNull())
    opened = history.where(F.col("valid_to").isNull())
    moved = advance(opened, current, key, check_cols, run_at).drop(OUTCOME)
    return closed.select(moved.columns).unionByName(moved)


def history_from_captures(captures: DataFrame, key: str, check_cols, at: str) -> DataFrame:
    """The same history computed in one pass from every capture at once.

    For each key, consecutive captures in which the key is present are
    compared; a version starts wherever the tracked values differ from the
    key's previous capture and ends where the next version starts.  Used to
    cross-check the run-by-run history.
    """
    from pyspark.sql import Window

    check_cols = list(check_cols)
    w = Window.partitionBy(key).orderBy(at)
    rows = captures.dropDuplicates([key, at])
    prev_same = reduce(
        lambda a, b: a & b,
        [F.col(c).eqNullSafe(F.lag(c).over(w)) for c in check_cols],
    )
    starts = (
        rows.withColumn("_first", F.lag(at).over(w).isNull())
        .withColumn("_same", prev_same)
        .where(F.col("_first") | ~F.col("_same"))
    )
    return starts.select(
        key,
        *check_cols,
        scd_id(key, F.col(at)).alias("scd_id"),
        F.col(at).alias("updated_at"),
        F.col(at).alias("valid_from"),
        F.lead(at).over(w).alias("valid_to"),
    )
