"""Stored type-2 histories: distribution centers and product prices.

A history table keeps closed versions apart from open ones.  Closed versions never change again, so
a run appends the few that it closes; it rewrites the open ones only, of which there is one
per key, however long the history is.  A run in which nothing changed leaves the table alone.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopmart.operators import history, marts
from shopmart.operators.asof import as_of_join
from shopmart.session import configure, new_work_dir
from shopmart.sources.fs import FileSystem
from shopmart.sources.tables import read_source

KEY = "id"
PRICES = ("cost", "retail_price")


class HistoryTable:
    """The growing type-2 history of one keyed table, at ``path``.

    ``_history.json`` names the folders of closed and of open versions and is replaced in
    one step, so readers see a whole run or none of it.  One writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, tracked):
        self.spark, self.path = spark, path.rstrip("/")
        self.key, self.tracked = key, list(tracked)
        self.fs = FileSystem(spark)

    def folders(self) -> dict | None:
        return self.fs.read_json(f"{self.path}/_history.json")

    def exists(self) -> bool:
        return self.folders() is not None

    def _read(self, stored: dict, names: list[str]) -> DataFrame:
        schema = StructType.fromJson(stored["schema"])
        if not names:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{n}" for n in names])

    def read(self) -> DataFrame:
        """Every version, closed and open."""
        stored = self.folders()
        if stored is None:
            raise FileNotFoundError(f"no history at {self.path}")
        return self._read(stored, stored["closed"] + stored["open"])

    def run(self, current: DataFrame, run_at) -> DataFrame:
        """One snapshot run at ``run_at`` over the rows of ``current``; the history afterwards."""
        stored = self.folders()
        opened = self._read(stored, stored["open"]) if stored else None
        rows = history.advance(opened, current.select(self.key, *self.tracked), self.key, self.tracked, run_at)
        run = f"runs/{uuid.uuid4().hex[:12]}"
        rows.write.partitionBy(history.OUTCOME).parquet(f"{self.path}/{run}")
        made = {n.partition("=")[2]: f"{run}/{n}" for n in self.fs.list_dirs(f"{self.path}/{run}") if "=" in n}
        if stored is None or made.keys() & {history.CLOSED, history.OPENED}:
            self.fs.write_json(
                f"{self.path}/_history.json",
                {
                    "schema": json.loads(rows.drop(history.OUTCOME).schema.json()),
                    "closed": (stored["closed"] if stored else []) + [made[o] for o in (history.CLOSED,) if o in made],
                    "open": [made[o] for o in (history.OPENED, history.KEPT) if o in made],
                },
            )
        return self.read()


def capture_times(captures: DataFrame) -> list:
    """Distinct capture instants, oldest first (one per snapshot run)."""
    return [r[0] for r in captures.select("captured_at").distinct().orderBy("captured_at").collect()]


def replay(table: HistoryTable, captures: DataFrame, runs=None) -> DataFrame:
    """Run the snapshot once per capture in capture order (or for ``runs``)."""
    for at in runs if runs is not None else capture_times(captures):
        table.run(captures.where(F.col("captured_at") == F.lit(at)), at)
    return table.read()


# ---- product prices ------------------------------------------------------------

def product_price_history(spark: SparkSession, source_root: str) -> DataFrame:
    """Every cost and retail price a product has had: one snapshot run per capture."""
    configure(spark)
    table = HistoryTable(spark, new_work_dir(spark, "product_prices"), KEY, PRICES)
    return replay(table, read_source(spark, source_root, "product_captures"))


def margins_at_sale(items: DataFrame, prices: DataFrame) -> DataFrame:
    """Order lines with the product's cost and retail price when the line was sold.

    Lines sold before their product's first version, and lines of unknown products, have
    neither, and so no profit and no discount.
    """
    lines = items.select(
        F.col("id").alias("order_item_id"), "order_id", "product_id", "created_at",
        F.col("sale_price").alias("item_sale_price"),
    )
    versions = prices.select(
        KEY, "valid_from", "valid_to",
        F.col("cost").alias("product_cost"), F.col("retail_price").alias("product_retail_price"),
    )
    return marts.with_item_margins(as_of_join(lines, versions, "product_id", KEY, "created_at"))


def line_margins_at_sale(spark: SparkSession, source_root: str) -> DataFrame:
    """Profit and discount of every order line at the prices valid when it was sold."""
    prices = product_price_history(spark, source_root)
    return margins_at_sale(read_source(spark, source_root, "order_items"), prices)
