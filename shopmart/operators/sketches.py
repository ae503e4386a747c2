"""Approximate aggregates for whole-clickstream reports.

Distinct counts use HyperLogLog sketches that keep a list of hashes while a group
is small, so small groups are counted almost exactly, and have a relative standard
error below 1% beyond that: every group stays well inside a 5% error bound.
Sketches merge map-side, so only a sketch of bounded size per group is shuffled.
Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``) with a
rank error of ``1 / accuracy``.  Heavy hitters are found from per-value counts
that are combined before the shuffle, then compared with a share of the total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Binary logarithm of a full sketch's number of registers.
DISTINCT_REGISTERS = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str, registers: int = DISTINCT_REGISTERS) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, registers))


def approx_quantiles(col: str, qs, accuracy: int = QUANTILE_ACCURACY) -> Column:
    return F.percentile_approx(col, list(qs), accuracy)


def heavy_hitters(df: DataFrame, col: str, share: float) -> DataFrame:
    """Values of ``col`` holding at least ``share`` of the rows, with counts.

    Counts are exact per value (partial aggregation keeps the shuffle to one
    row per value and task); the total is the sum of these counts.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count")).scalar()
    return counts.where(F.col("count") >= F.lit(share) * total)
