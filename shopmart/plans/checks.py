"""Check reports of the built tables and the whole-suite verdict.

Each job builds what it checks in a fresh warehouse (see ``builds``) and
returns one row per check: ``check, severity, failures, status``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.operators import marts, quality
from shopmart.plans import builds, events, suites
from shopmart.session import configure
from shopmart.sources.tables import read_source, write_table

# Freshness of the clickstream: warn after 12 hours, error after 24 hours.
FRESHNESS_WARN_SECONDS = 12 * 3600
FRESHNESS_ERROR_SECONDS = 24 * 3600
FRESHNESS_CHECK_TIMES = ("2026-05-01 06:00:00", "2026-05-01 18:00:00", "2026-05-02 06:00:00")


def orders_checks(spark: SparkSession, source_root: str) -> DataFrame:
    return builds.build_staged_orders(builds.Warehouse(spark, source_root)).checks


def order_items_checks(spark: SparkSession, source_root: str) -> DataFrame:
    return builds.build_staged_order_items(builds.Warehouse(spark, source_root)).checks


def products_checks(spark: SparkSession, source_root: str) -> DataFrame:
    wh = builds.Warehouse(spark, source_root)
    parts = []
    for version in (1, 2):
        res = builds.build_staged_products(wh, version)
        parts.append(res.checks.select(F.lit(version).cast("bigint").alias("version"), "*"))
    return parts[0].unionByName(parts[1])


def enriched_items_checks(spark: SparkSession, source_root: str) -> DataFrame:
    return builds.build_enriched_items(builds.Warehouse(spark, source_root)).checks


def mart_checks(spark: SparkSession, source_root: str) -> DataFrame:
    return builds.build_orders_mart(builds.Warehouse(spark, source_root)).checks


def order_line_count_reconciliation(spark: SparkSession, source_root: str) -> DataFrame:
    """Orders whose declared line count disagrees with their lines, orders
    without lines and line groups without an order."""
    wh = builds.Warehouse(spark, source_root)
    orders = builds.build_staged_orders(wh).table
    items = builds.build_staged_order_items(wh).table
    return quality.reconcile_counts(orders, items, "order_id", "num_items_ordered")


def failing_rows(spark: SparkSession, source_root: str, out_path: str | None = None) -> DataFrame:
    """Offending staged-order rows of every failing row-level orders check,
    stored as a table that each run replaces."""
    wh = builds.Warehouse(spark, source_root)
    orders = builds.build_staged_orders(wh).table
    rows = quality.failing_rows(orders, suites.orders_suite())
    path = out_path or wh.path("failing_rows/staged_orders")
    write_table(rows, path, "Rows failing the row-level checks of staged orders.")
    return spark.read.parquet(path)


def failing_rows_store(spark: SparkSession, source_root: str) -> DataFrame:
    return failing_rows(spark, source_root)


def events_freshness(events_df: DataFrame, as_of=FRESHNESS_CHECK_TIMES) -> DataFrame:
    return quality.freshness(
        events_df, "created_at", list(as_of), FRESHNESS_WARN_SECONDS, FRESHNESS_ERROR_SECONDS
    )


class StaleSourceError(RuntimeError):
    """Raised by ``freshness_gate`` when a source is older than its error limit."""


def freshness_gate(report: DataFrame) -> None:
    """Signal failure to the caller when any check instant grades ``error``."""
    stale = report.where(F.col("status") == "error").select("as_of", "max_loaded_at").collect()
    if stale:
        raise StaleSourceError(
            "source too old at " + ", ".join(str(r["as_of"]) for r in stale)
        )


def events_freshness_check(spark: SparkSession, source_root: str) -> DataFrame:
    """Age of the newest event at each check instant, graded pass/warn/error."""
    configure(spark)
    return events_freshness(read_source(spark, source_root, "web_events"))


def full_suite(wh: builds.Warehouse, seed_table: DataFrame, events_table: DataFrame) -> DataFrame:
    """Every declared check of the build, one row per (model, check)."""
    orders = builds.build_staged_orders(wh)
    parts = [orders.checks.select(F.lit("staged_orders").alias("model"), "*")]
    # Before order lines, whose checks look products up.
    for v in (1, 2):
        res = builds.build_staged_products(wh, v)
        parts.append(res.checks.select(F.lit(f"staged_products_v{v}").alias("model"), "*"))
    items = builds.build_staged_order_items(wh)
    parts.append(items.checks.select(F.lit("staged_order_items").alias("model"), "*"))
    parts.append(builds.build_enriched_items(wh).checks.select(F.lit("enriched_items").alias("model"), "*"))
    parts.append(builds.build_orders_mart(wh).checks.select(F.lit("orders_mart").alias("model"), "*"))
    parts.append(
        quality.run_checks(marts.first_order_created(orders.table), suites.first_order_suite(), "first_order")
    )
    parts.append(quality.run_checks(seed_table, suites.seed_suite(), "new_centers_seed"))
    parts.append(quality.run_checks(events_table, suites.events_suite(), "staged_events"))
    recon = quality.reconcile_counts(orders.table, items.table, "order_id", "num_items_ordered")
    parts.append(
        quality.with_status(
            recon.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit("staged_orders").alias("model"),
                F.lit("order_line_count_reconciliation").alias("check"),
                F.lit("warn").alias("severity"),
                "failures",
            )
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(spark: SparkSession, source_root: str) -> DataFrame:
    """The whole declared suite as one verdict table (77 checks)."""
    wh = builds.Warehouse(spark, source_root)
    seed = read_source(spark, source_root, "new_centers")
    load = events.EventsLoad(spark, wh.path("staged_events"))
    stored_events = load.run(read_source(spark, source_root, "web_events"), None, full_refresh=True)
    report = full_suite(wh, seed, stored_events)
    write_table(report, wh.path("_quality/report"))
    return spark.read.parquet(wh.path("_quality/report"))


def checked_quality_report(spark: SparkSession, source_root: str) -> DataFrame:
    """The stored quality report, for scheduled runs: raises after storing it
    when an error-level check failed; warnings do not stop a run."""
    report = quality_report(spark, source_root)
    quality.gate(report)
    return report
