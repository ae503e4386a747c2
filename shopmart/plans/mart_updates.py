"""The order mart kept up to date: only orders that have changed are computed and stored again.

The source tables carry no change times, so every run takes a fingerprint of each order and
of its lines and compares them with those of the last run.  That reads a few columns and moves
one short row per order.  An order is affected when

* its own values have changed, or it is new or gone,
* its lines have changed, or the catalogue data of a product on one of them,
* its buyer's first order has changed, which moves the days since then.

The mart is stored by day of the order.  A run rewrites the days of affected orders and copies
the rows of other orders in them as they are.  The fingerprints belong to the run that stored
them, and become valid with its rows in one step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.operators import changes, marts, quality, staging
from shopmart.plans import builds, contracts, suites
from shopmart.plans.events import distinct_days
from shopmart.sources.day_table import DayTable

# Departments that the mart's contract has columns for.
DEPARTMENTS = ("Men", "Women")


class OrdersMart:
    """The incrementally updated order mart of a warehouse."""

    def __init__(self, wh: builds.Warehouse):
        self.wh = wh
        self.table = DayTable(wh.spark, wh.path("orders_mart_by_day"), "order_created_at", "order_date")

    def _seen_path(self, run: str) -> str:
        return f"{self.table.path}/_seen/{run}"

    def _keep(self, frame: DataFrame, run: str, name: str) -> DataFrame:
        frame.write.parquet(f"{self._seen_path(run)}/{name}")
        return self._kept(run, name)

    def _kept(self, run: str, name: str) -> DataFrame:
        return self.wh.spark.read.parquet(f"{self._seen_path(run)}/{name}")

    def _states(self, orders: DataFrame, items: DataFrame, first: DataFrame) -> DataFrame:
        """Per order: its days and the fingerprints of its rows and of its lines."""
        dated = marts.attach_first_order(orders, first)
        rows = dated.groupBy("order_id").agg(
            F.sum(changes.fingerprint(dated.columns).cast("decimal(20,0)")).alias("order_state"),
            F.sort_array(F.collect_set(F.to_date("created_at"))).alias("days"),
        )
        lines = changes.fingerprints(items, "order_id", items.columns, "lines_state")
        return rows.join(lines, "order_id", "left")

    def affected(self, run: str, items: DataFrame) -> DataFrame:
        """Orders to store again in ``run``, with the days they are and were stored under."""
        last = self.table.manifest()["run"]
        by_state = changes.changed_keys(self._kept(last, "orders"), self._kept(run, "orders"), "order_id")
        products = changes.changed_keys(self._kept(last, "products"), self._kept(run, "products"), "product_id")
        repriced = items.join(products.select("product_id"), "product_id", "left_semi").select("order_id").distinct()
        by_product = self._kept(run, "orders").join(repriced, "order_id", "left_semi")
        return by_state.select("order_id", "days", "_before_days").unionByName(
            by_product.select("order_id", "days", F.col("days").alias("_before_days"))
        ).groupBy("order_id").agg(F.first("days").alias("days"), F.first("_before_days").alias("before"))

    def update(self) -> builds.BuildResult:
        """Bring the mart up to date with the warehouse's sources, and check it."""
        orders = staging.stage_orders(self.wh.source("shop_orders"))
        items = staging.stage_order_items(self.wh.source("order_items"))
        products = staging.stage_products(self.wh.source("products"), 2)
        first = marts.first_order_created(orders)
        run = f"update-{uuid.uuid4().hex[:12]}"
        self._keep(self._states(orders, items, first), run, "orders")
        self._keep(changes.fingerprints(products, "product_id", products.columns, "state"), run, "products")
        if not self.table.exists():
            self._publish(run, self._rows(orders, items, products, first), None)
        else:
            affected = self._keep(self.affected(run, items), run, "affected")
            # One value per day of the mart at most.
            days = distinct_days(affected.select(F.explode(F.concat(*[
                F.coalesce(c, F.array().cast("array<date>")) for c in ("days", "before")
            ]))))
            if days:
                of_affected = lambda rows: rows.join(affected.select("order_id"), "order_id", "left_semi")
                fresh = self._rows(of_affected(orders), of_affected(items), products, first)
                kept = self.table.read_days(days).join(affected.select("order_id"), "order_id", "left_anti")
                self._publish(run, kept.unionByName(fresh), days)
        table = self.table.read()
        checks, errors = self.wh.record_checks(
            "orders_mart_by_day", quality.run_checks(table, suites.mart_suite(orders))
        )
        return builds.BuildResult("orders_mart_by_day", table, checks, errors)

    def _rows(self, orders: DataFrame, items: DataFrame, products: DataFrame, first: DataFrame) -> DataFrame:
        enriched = marts.enrich_items(items, products)
        others = [d for d in marts.discover_values(enriched, "product_department") if d not in DEPARTMENTS]
        mart = marts.dim_orders(orders, enriched, [*DEPARTMENTS, *others], first)
        return quality.enforce_contract(mart, contracts.ORDERS_MART)

    def _publish(self, run: str, rows: DataFrame, days: list[str] | None) -> None:
        self.table.stage(rows, run, days)
        self.table.publish(run)
