"""Distribution centers: seed load, type-2 history and as-of lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.operators import quality
from shopmart.operators.asof import as_of_join
from shopmart.plans import contracts, suites
from shopmart.plans.histories import HistoryTable, capture_times, replay
from shopmart.session import configure, new_work_dir
from shopmart.sources.tables import load_csv, read_source, write_table

KEY = "id"
TRACKED = ("name", "latitude", "longitude")


def latest_capture(captures: DataFrame) -> DataFrame:
    """Rows of the most recent capture (largest ``captured_at``)."""
    newest = captures.agg(F.max("captured_at").alias("_at"))
    return captures.join(newest, F.col("captured_at") == F.col("_at"), "left_semi")


def with_seed(current: DataFrame, seed: DataFrame) -> DataFrame:
    """Current centers followed by the seeded new centers, each with its origin."""
    cols = ["id", "name", "latitude", "longitude"]
    return current.select(*cols, F.lit("capture").alias("origin")).unionByName(
        seed.select(*cols, F.lit("seed").alias("origin"))
    )


def centers_with_seed(spark: SparkSession, source_root: str) -> DataFrame:
    configure(spark)
    captures = read_source(spark, source_root, "center_captures")
    return with_seed(latest_capture(captures), read_source(spark, source_root, "new_centers"))


def load_seed(spark: SparkSession, csv_path: str, table_path: str) -> tuple[DataFrame, DataFrame]:
    """Load the hand-kept new-centers file under declared types and check it.

    Returns the stored seed table and its check results.
    """
    seed = load_csv(spark, csv_path, contracts.NEW_CENTERS_SEED)
    write_table(seed, table_path, "Distribution centers to be added, from a hand-kept list.")
    table = spark.read.parquet(table_path)
    return table, quality.run_checks(table, suites.seed_suite())


# ---- history -----------------------------------------------------------------

def center_history(spark: SparkSession, path: str) -> HistoryTable:
    """The growing type-2 history table of distribution centers."""
    return HistoryTable(spark, path, KEY, TRACKED)


def replay_history(spark: SparkSession, captures: DataFrame, path: str, runs=None) -> DataFrame:
    """Run the snapshot once per capture in capture order (or for ``runs``)."""
    return replay(center_history(spark, path), captures, runs)


def centers_history_replay(spark: SparkSession, source_root: str) -> DataFrame:
    """Full center history: one snapshot run per capture, oldest first."""
    configure(spark)
    captures = read_source(spark, source_root, "center_captures")
    return replay_history(spark, captures, new_work_dir(spark, "center_history") + "/history")


def change_summary(captures: DataFrame, hist: DataFrame) -> DataFrame:
    """Per run: ids new, changed, unchanged and missing, from the history.

    A version starting at a run is new if it is the key's first version and
    changed otherwise; present ids that opened nothing were unchanged; ids
    first seen before a run but absent from its capture were missing.
    """
    firsts = hist.groupBy(KEY).agg(F.min("valid_from").alias("_first"))
    starts = (
        hist.join(firsts, KEY)
        .groupBy(F.col("valid_from").alias("run_at"))
        .agg(
            F.count_if(F.col("valid_from") == F.col("_first")).alias("new_ids"),
            F.count_if(F.col("valid_from") != F.col("_first")).alias("changed_ids"),
        )
    )
    present = (
        captures.select(KEY, "captured_at").distinct()
        .groupBy(F.col("captured_at").alias("run_at"))
        .agg(F.count(F.lit(1)).alias("_present"))
    )
    from pyspark.sql import Window

    runs = present.join(starts, "run_at", "left").fillna(0, ["new_ids", "changed_ids"])
    # Ids known before a run: all first versions opened by earlier runs.  The
    # window runs over one row per run.
    before = Window.orderBy("run_at").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_known", F.coalesce(F.sum("new_ids").over(before), F.lit(0)))
    return runs.select(
        "run_at",
        F.col("new_ids").cast("bigint"),
        F.col("changed_ids").cast("bigint"),
        (F.col("_present") - F.col("new_ids") - F.col("changed_ids")).cast("bigint").alias("unchanged_ids"),
        (F.col("_known") - (F.col("_present") - F.col("new_ids"))).cast("bigint").alias("missing_ids"),
    )


def center_change_summary(spark: SparkSession, source_root: str) -> DataFrame:
    configure(spark)
    captures = read_source(spark, source_root, "center_captures")
    hist = replay_history(spark, captures, new_work_dir(spark, "center_history") + "/history")
    return change_summary(captures, hist)


def lines_with_center(items: DataFrame, products: DataFrame, hist: DataFrame) -> DataFrame:
    """Each order line with its product's center as it was at the line's time."""
    lines = items.select(
        F.col("id").alias("order_item_id"), "product_id", "created_at"
    ).join(
        products.select(F.col("id").alias("_pid"), "distribution_center_id"),
        F.col("product_id") == F.col("_pid"),
        "left",
    )
    versions = hist.select(
        F.col(KEY).alias("_center"),
        F.col("name").alias("center_name"),
        F.col("latitude").alias("center_latitude"),
        F.col("longitude").alias("center_longitude"),
        "valid_from",
        "valid_to",
    )
    joined = as_of_join(lines, versions, "distribution_center_id", "_center", "created_at")
    return joined.select(
        "order_item_id", "product_id", "created_at", "distribution_center_id",
        "center_name", "center_latitude", "center_longitude",
    )


def lines_with_center_as_of(spark: SparkSession, source_root: str) -> DataFrame:
    configure(spark)
    captures = read_source(spark, source_root, "center_captures")
    hist = replay_history(spark, captures, new_work_dir(spark, "center_history") + "/history")
    return lines_with_center(
        read_source(spark, source_root, "order_items"),
        read_source(spark, source_root, "products"),
        hist,
    )


def centers_snapshot_run(spark: SparkSession, source_root: str) -> DataFrame:
    """History after the snapshot runs of the first two captures."""
    configure(spark)
    captures = read_source(spark, source_root, "center_captures")
    first_two = capture_times(captures)[:2]
    path = new_work_dir(spark, "center_snapshot") + "/history"
    return replay_history(spark, captures, path, runs=first_two)


def center_lines_by_month(spark: SparkSession, source_root: str) -> DataFrame:
    """Order lines per month and distribution-center version: each line counts
    for the center (and the name it had) when the line was created."""
    from shopmart.functions.scalars import month_start

    lines = lines_with_center_as_of(spark, source_root)
    return lines.groupBy(
        month_start("created_at").alias("month"), "distribution_center_id", "center_name"
    ).agg(F.count(F.lit(1)).alias("lines"))
