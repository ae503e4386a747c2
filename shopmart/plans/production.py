"""The nightly production build and its resumable retry.

Order: freshness gate (an error stops everything), seed load, center snapshot
with the last capture, staged orders, products v1 and v2, order lines, the
incremental events load, enriched lines, then the mart.  Products come before
order lines because the checks of order lines look products up.  Each step's
checks run right after it; an error-level failure marks the step failed and skips every
step that reads its table, while warnings never stop anything.

Every step's outcome is recorded in a build log beside the tables as soon as
the step ends, so a build that stopped can be resumed with ``retry``: steps
recorded as successful are neither rerun nor rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.operators import quality
from shopmart.plans import builds, centers, checks, events, suites
from shopmart.session import configure, new_work_dir
from shopmart.sources.fs import FileSystem
from shopmart.sources.tables import write_table

NIGHTLY_AS_OF = "2026-05-01 06:00:00"

SUCCESS, FAILED, SKIPPED = "success", "failed", "skipped"


@dataclass
class Step:
    name: str
    reads: tuple = field(default_factory=tuple)


STEPS = (
    Step("events_freshness_check"),
    Step("new_centers_seed_load"),
    Step("centers_snapshot_run"),
    Step("staged_orders_build"),
    Step("staged_products_v1_build"),
    Step("staged_products_v2_build"),
    Step("staged_order_items_build"),
    Step("events_incremental_load"),
    Step("enriched_items_build", ("staged_order_items_build", "staged_products_v2_build")),
    Step("orders_mart_build", ("staged_orders_build", "enriched_items_build")),
)


class ProductionBuild:
    """One build of every table below ``out_root`` at ``as_of``."""

    def __init__(
        self, spark: SparkSession, source_root: str, out_root: str, as_of=NIGHTLY_AS_OF, given: dict | None = None
    ):
        self.spark = configure(spark)
        self.wh = builds.Warehouse(spark, source_root, out_root, given)
        self.as_of = events.as_timestamp(as_of)
        self.fs = FileSystem(spark)
        self.log_path = self.wh.path(f"_build_log/{self.as_of.strftime('%Y%m%dT%H%M%S')}.json")

    # ---- the build log ----
    def log(self) -> dict:
        return self.fs.read_json(self.log_path) or {}

    def _record(self, name: str, outcome: str, error_checks: int, error: str | None = None) -> None:
        entries = self.log()
        entries[name] = {"outcome": outcome, "error_checks": int(error_checks)}
        if error:
            entries[name]["error"] = error
        self.fs.write_json(self.log_path, entries)

    # ---- steps ----
    def _freshness(self) -> int:
        report = checks.events_freshness(self.wh.source("web_events"), [self.as_of])
        write_table(report, self.wh.path("_quality/events_freshness"))
        stored = self.spark.read.parquet(self.wh.path("_quality/events_freshness"))
        return stored.where(F.col("status") == "error").count()

    def _seed(self) -> int:
        seed = self.wh.source("new_centers").select("id", "name", "latitude", "longitude")
        table = self.wh.write(seed, "new_centers_seed", "Distribution centers to be added.")
        _, errors = self.wh.record_checks(
            "new_centers_seed", quality.run_checks(table, suites.seed_suite())
        )
        return errors

    def _snapshot(self) -> int:
        captures = self.wh.source("center_captures")
        last = centers.latest_capture(captures)
        run_at = captures.agg(F.max("captured_at")).first()[0]
        # Running the same capture again is a no-op, so a resumed build may
        # repeat this step safely.
        centers.center_history(self.spark, self.wh.path("center_history")).run(last, run_at)
        return 0

    def _events(self) -> int:
        load = events.EventsLoad(self.spark, self.wh.path("staged_events"))
        load.run(self.wh.source("web_events"), self.as_of)
        report = load.record_checks()
        return report.where(F.col("status") == "error").count()

    def _run_step(self, name: str) -> int:
        wh = self.wh
        if name == "events_freshness_check":
            return self._freshness()
        if name == "new_centers_seed_load":
            return self._seed()
        if name == "centers_snapshot_run":
            return self._snapshot()
        if name == "events_incremental_load":
            return self._events()
        build = {
            "staged_orders_build": builds.build_staged_orders,
            "staged_order_items_build": builds.build_staged_order_items,
            "staged_products_v1_build": lambda w: builds.build_staged_products(w, 1),
            "staged_products_v2_build": lambda w: builds.build_staged_products(w, 2),
            "enriched_items_build": builds.build_enriched_items,
            "orders_mart_build": builds.build_orders_mart,
        }[name]
        return build(wh).error_checks

    def run(self, select: list[str] | None = None, resume: bool = False) -> list[dict]:
        """Run the steps in order (only ``select`` if given).

        With ``resume``, steps whose recorded outcome is success are kept as
        they are.  Returns the per-step rows, with ``rerun`` telling whether
        this call ran the step.
        """
        previous = self.log() if resume else {}
        if not resume:
            self.fs.write_json(self.log_path, {})
        outcomes: dict[str, str] = {}
        rows = []
        stop_all = False
        for step in STEPS:
            done = previous.get(step.name)
            if resume and done and done["outcome"] == SUCCESS:
                outcomes[step.name] = SUCCESS
                self._record(step.name, SUCCESS, done["error_checks"])
                rows.append({
                    "step": step.name, "outcome": SUCCESS,
                    "error_checks": done["error_checks"], "rerun": False,
                })
                continue
            if select is not None and step.name not in select:
                continue
            blocked = stop_all or any(outcomes.get(r) in (FAILED, SKIPPED) for r in step.reads)
            message = None
            if blocked:
                outcome, errors = SKIPPED, 0
            else:
                try:
                    errors = self._run_step(step.name)
                    outcome = FAILED if errors else SUCCESS
                except Exception as exc:
                    # A step that raises fails like one whose error checks fail;
                    # the message is kept in the build log.
                    outcome, errors, message = FAILED, 0, f"{type(exc).__name__}: {exc}"[:2000]
            if step.name == "events_freshness_check" and outcome == FAILED:
                stop_all = True
            outcomes[step.name] = outcome
            self._record(step.name, outcome, errors, message)
            rows.append({"step": step.name, "outcome": outcome, "error_checks": errors, "rerun": True})
        return rows

    def retry(self) -> list[dict]:
        """Rerun only the steps whose last outcome was failed, skipped or missing."""
        return self.run(resume=True)


def outcome_table(spark: SparkSession, rows: list[dict], with_rerun: bool = False) -> DataFrame:
    schema = "step string, outcome string, error_checks bigint" + (", rerun boolean" if with_rerun else "")
    cols = ["step", "outcome", "error_checks"] + (["rerun"] if with_rerun else [])
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def production_build(spark: SparkSession, source_root: str) -> DataFrame:
    """The nightly build at 2026-05-01 06:00 into a fresh warehouse."""
    build = ProductionBuild(spark, source_root, new_work_dir(spark, "production"), NIGHTLY_AS_OF)
    return outcome_table(spark, build.run())


class BuildError(RuntimeError):
    """Raised by ``nightly_run`` when a step failed or was skipped."""


def nightly_run(build: ProductionBuild) -> list[dict]:
    """Run all steps and signal failure to whoever started the run.

    Every outcome is recorded first, so ``retry`` can pick up from there.
    """
    rows = build.run()
    open_steps = [f"{r['step']} ({r['outcome']})" for r in rows if r["outcome"] != SUCCESS]
    if open_steps:
        raise BuildError("steps without success: " + ", ".join(open_steps))
    return rows
