"""The shop's headline metrics, each defined once and answered by any valid breakdown.

A metric is a formula over sums that can be added up.  The sums are made once per finest group of all
dimensions and kept; every request adds them up to its own groups, so ratios are always taken per
group and never averaged from smaller ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.operators import sessions
from shopmart.plans.reports import order_totals, staged_events


def _share(part: str, whole: str) -> Column:
    """``part / whole``, NULL when the whole is 0 or missing."""
    return F.when(F.col(whole) != 0, F.col(part).cast("double") / F.col(whole))


@dataclass(frozen=True)
class Metric:
    """``value`` over the sums of one table of facts."""

    facts: str
    value: Column


@dataclass(frozen=True)
class Facts:
    """Rows to count: their sums, and the dimensions that they can be grouped by."""

    sums: dict[str, Column]
    dimensions: dict[str, Column]


def week(ts: str) -> Column:
    """Monday of the UTC week of a timestamp."""
    return F.to_date(F.date_trunc("week", ts))


def definitions() -> tuple[dict[str, Facts], dict[str, Metric]]:
    """Every table of facts and every metric."""
    facts = {
        "orders": Facts(
            {
                "_orders": F.count(F.lit(1)),
                "_revenue": F.coalesce(F.sum("total_sale_price"), F.lit(0.0)),
                "_profit": F.coalesce(F.sum("total_profit"), F.lit(0.0)),
            },
            {"week": week("created_at"), "order_status": F.col("status")},
        ),
        "visits": Facts(
            {"_visits": F.count(F.lit(1)), "_purchasing": F.count_if("purchased")},
            {"week": week("started_at")},
        ),
    }
    metrics = {
        "orders": Metric("orders", F.coalesce("_orders", F.lit(0))),
        "revenue": Metric("orders", F.coalesce("_revenue", F.lit(0.0))),
        "aov": Metric("orders", _share("_revenue", "_orders")),
        "margin": Metric("orders", _share("_profit", "_revenue")),
        "conversion": Metric("visits", _share("_purchasing", "_visits")),
    }
    return facts, metrics


class ShopMetrics:
    """Answers requests for metrics from stored sums.

    ``orders`` has one row per order with its totals, ``visits`` one row per visit.
    """

    def __init__(self, orders: DataFrame, visits: DataFrame):
        self.facts, self.metrics = definitions()
        # Checkpointed: a row per week and status is all that requests read.
        self._sums = {
            name: rows.groupBy(*[c.alias(d) for d, c in self.facts[name].dimensions.items()])
            .agg(*[c.alias(s) for s, c in self.facts[name].sums.items()])
            .checkpoint()
            for name, rows in (("orders", orders), ("visits", visits))
        }

    def answer(self, metrics: list[str], dimensions: list[str] = ()) -> DataFrame:
        """One row per group with at least one order or visit: ``dimensions``, then ``metrics``.

        Raises ``ValueError`` for unknown names, and for a metric whose facts do not have a
        dimension, such as conversion by order status.
        """
        unknown = [m for m in metrics if m not in self.metrics]
        known = {d for f in self.facts.values() for d in f.dimensions}
        unknown += [d for d in dimensions if d not in known]
        if unknown or not metrics:
            raise ValueError(f"unknown metrics or dimensions: {', '.join(unknown) or 'no metric asked'}")
        needed = sorted({self.metrics[m].facts for m in metrics})
        for metric in metrics:
            lacking = [d for d in dimensions if d not in self.facts[self.metrics[metric].facts].dimensions]
            if lacking:
                raise ValueError(f"{metric} cannot be grouped by {', '.join(lacking)}")
        rows = self._sums[needed[0]]
        for name in needed[1:]:
            rows = rows.unionByName(self._sums[name], allowMissingColumns=True)
        sums = [s for name in needed for s in self.facts[name].sums]
        # A group appears only if it has rows; a total over nothing has none.
        found = rows.groupBy(*dimensions).agg(F.count(F.lit(1)).alias("_groups"), *[F.sum(s).alias(s) for s in sums])
        return found.where("_groups > 0").select(*dimensions, *[self.metrics[m].value.alias(m) for m in metrics])


ORDER_METRICS = ["orders", "revenue", "aov", "margin"]

# What the dashboards ask for.
REQUESTS = {
    "total": ([*ORDER_METRICS, "conversion"], []),
    "week": ([*ORDER_METRICS, "conversion"], ["week"]),
    "status": (ORDER_METRICS, ["order_status"]),
    "week_status": (ORDER_METRICS, ["week", "order_status"]),
}


def metrics_for_bi(spark: SparkSession, source_root: str) -> DataFrame:
    """The dashboards' requests in one table; what a request does not ask for is NULL."""
    visits = sessions.session_flags(staged_events(spark, source_root), {"purchased": F.col("event_type") == "purchase"})
    shop = ShopMetrics(order_totals(spark, source_root), visits)
    schema = "request string, week date, order_status string, orders bigint, revenue double, aov double, margin double, conversion double"
    out = spark.createDataFrame([], schema)
    for name, (metrics, dimensions) in REQUESTS.items():
        rows = shop.answer(metrics, dimensions).withColumn("request", F.lit(name))
        out = out.unionByName(rows, allowMissingColumns=True)
    return out
