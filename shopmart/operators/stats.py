"""Exact order statistics without collecting a group into one task.

``exact_median`` finds the middle value(s) of each group in three small
steps: values are counted per distinct value, the distinct values are counted
into fixed-width bins, and a running sum over the bins of each group (a table
of at most ``range / width`` rows per group) locates the bins holding the
middle ranks.  Only the distinct values inside those bins are then ranked.
No group's values are ever held together, so a group holding a large share of
the rows costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, keys: list[str], value: str, bin_width: float) -> DataFrame:
    """Per group of ``keys``: ``n`` (non-NULL values), ``mean`` and ``median`` (the
    middle value, or the mean of the two middle values for an even count)."""
    vals = df.where(F.col(value).isNotNull())
    distinct = vals.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    distinct = distinct.withColumn("_bin", F.floor(F.col(value) / F.lit(bin_width)))
    bins = distinct.groupBy(*keys, "_bin").agg(
        F.sum("_c").alias("_bc"), F.sum(F.col("_c") * F.col(value)).alias("_bs")
    )
    w = Window.partitionBy(*keys).orderBy("_bin")
    bins = bins.withColumn("_upto", F.sum("_bc").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    totals = bins.groupBy(*keys).agg(
        F.max("_upto").alias("n"), (F.sum("_bs") / F.sum("_bc")).alias("mean")
    )
    # 1-based ranks of the lower and upper middle values.
    ranks = totals.select(
        *keys,
        "n",
        "mean",
        F.explode(
            F.array(
                F.struct(F.lit("lo").alias("_which"), F.floor((F.col("n") + 1) / 2).alias("_rank")),
                F.struct(F.lit("hi").alias("_which"), (F.floor(F.col("n") / 2) + 1).alias("_rank")),
            )
        ).alias("_r"),
    ).select(*keys, "n", "mean", "_r._which", "_r._rank")
    hit_bins = ranks.join(bins, keys).where(
        (F.col("_upto") - F.col("_bc") < F.col("_rank")) & (F.col("_rank") <= F.col("_upto"))
    ).select(*keys, "n", "mean", "_which", "_rank", "_bin", (F.col("_upto") - F.col("_bc")).alias("_offset"))
    in_bin = Window.partitionBy(*keys, "_bin").orderBy(value)
    ranked = distinct.join(hit_bins.select(*keys, "_bin").distinct(), [*keys, "_bin"], "left_semi")
    ranked = ranked.withColumn("_cum", F.sum("_c").over(in_bin.rowsBetween(Window.unboundedPreceding, 0)))
    picked = hit_bins.join(ranked, [*keys, "_bin"]).where(
        (F.col("_offset") + F.col("_cum") - F.col("_c") < F.col("_rank"))
        & (F.col("_rank") <= F.col("_offset") + F.col("_cum"))
    )
    return picked.groupBy(*keys).agg(
        F.first("n").alias("n"), F.first("mean").alias("mean"), F.avg(value).alias("median")
    )
