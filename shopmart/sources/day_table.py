"""A Parquet table stored by UTC day, committed run by run.

Layout::

    <path>/_manifest.json                 schema and the folder of every live day
    <path>/_data/<run>/<attempt>/_day=YYYY-MM-DD/   files a run wrote for one day
    <path>/_runs/<run>/plan.json          what the run replaces

A run writes the complete new content of every day it touches into its own
``_data/<run>/<attempt>`` folder and records its plan.  Publishing writes a new
manifest in which those days point at the run's folders (days the run emptied
are dropped) and every other day keeps its folder.  The manifest is replaced
in one atomic move, so readers see either the whole run or none of it, and
days outside the run keep their files.  A run that stops before publishing
changes nothing visible; running it again with the same run id picks up the
staged plan and publishes it, unless another run was published meanwhile: then
it is staged again.  Nothing is renamed or deleted: replaced day
folders stay behind, unreferenced, until housekeeping removes them.

Readers go through ``read`` / ``read_days``: they take folder paths from the
manifest (so a table with thousands of days is never listed in full) and the
stored schema (so days written before a column was added read it as NULL, with
no footer merge).  The day column is stored in the files as well.

One writer at a time is assumed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from shopmart.sources.fs import FileSystem

NULL_DAY = "__HIVE_DEFAULT_PARTITION__"
PART = "_day"


def merged_schema(old: StructType | None, new: StructType) -> StructType:
    """Columns of ``old`` in place, then columns only ``new`` has, appended.

    A column present in both keeps its stored type; a differing type is an error
    rather than a silent retype.
    """
    if old is None:
        return new
    fields = list(old.fields)
    known = {f.name: f for f in old.fields}
    for f in new.fields:
        if f.name not in known:
            fields.append(StructField(f.name, f.dataType, True))
        elif known[f.name].dataType != f.dataType:
            raise TypeError(
                f"column {f.name} would change type from "
                f"{known[f.name].dataType.simpleString()} to {f.dataType.simpleString()}"
            )
    return StructType(fields)


class DayTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ts_col: str = "created_at",
        day_col: str = "event_date",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.ts_col = ts_col
        self.day_col = day_col
        self.fs = FileSystem(spark)

    # ---- the manifest ------------------------------------------------------
    def manifest(self) -> dict | None:
        return self.fs.read_json(f"{self.path}/_manifest.json")

    def schema(self) -> StructType | None:
        m = self.manifest()
        return None if m is None else StructType.fromJson(m["schema"])

    def exists(self) -> bool:
        return self.manifest() is not None

    def days(self) -> list[str]:
        m = self.manifest()
        return sorted(m["days"]) if m else []

    def day_folders(self) -> dict[str, str]:
        """Live day -> folder (relative to the table path)."""
        m = self.manifest()
        return dict(m["days"]) if m else {}

    # ---- reading -----------------------------------------------------------
    def _full_schema(self, schema: StructType) -> StructType:
        return StructType(list(schema.fields) + [StructField(self.day_col, DateType(), True)])

    def _read(self, manifest: dict, days: list[str]) -> DataFrame:
        full = self._full_schema(StructType.fromJson(manifest["schema"]))
        folders = [manifest["days"][d] for d in days if d in manifest["days"]]
        if not folders:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(*[f"{self.path}/{f}" for f in folders])

    def read(self, with_day: bool = False) -> DataFrame:
        """Every live row under the stored schema (empty if nothing is stored)."""
        m = self.manifest()
        if m is None:
            raise FileNotFoundError(f"no table at {self.path}")
        df = self._read(m, sorted(m["days"]))
        return df if with_day else df.drop(self.day_col)

    def read_days(self, days: list[str]) -> DataFrame:
        """Rows of the given days only; only their folders are read."""
        m = self.manifest()
        if m is None:
            raise FileNotFoundError(f"no table at {self.path}")
        df = self._read(m, days)
        real = [d for d in days if d != NULL_DAY]
        cond = F.col(self.day_col).isin([F.lit(d).cast("date") for d in real]) if real else F.lit(False)
        if NULL_DAY in days:
            cond = cond | F.col(self.day_col).isNull()
        return df.where(cond).drop(self.day_col)

    def latest_ts(self):
        """Largest timestamp stored, read from the newest day folder only."""
        days = [d for d in self.days() if d != NULL_DAY]
        for day in reversed(days):
            row = self.read_days([day]).agg(F.max(self.ts_col)).first()
            if row[0] is not None:
                return row[0]
        if NULL_DAY in self.days():
            return self.read().agg(F.max(self.ts_col)).first()[0]
        return None

    # ---- writing -----------------------------------------------------------
    def run_dir(self, token: str) -> str:
        return f"{self.path}/_runs/{token}"

    def run_state(self, token: str) -> str | None:
        """``done`` once published, ``staged`` when its plan can be published, else None.

        A run counts as done only for the table it went into: a full rewrite
        starts a new generation.  A plan made before another run was published
        is stale and has to be staged again.
        """
        m = self.manifest() or {}
        committed = self.fs.read_text(f"{self.run_dir(token)}/committed")
        if m and (m.get("run") == token or committed == m.get("generation")):
            return "done"
        plan = self.fs.read_json(f"{self.run_dir(token)}/plan.json")
        return "staged" if plan is not None and plan["base"] == m.get("version", 0) else None

    def stage(
        self,
        df: DataFrame,
        token: str,
        days: list[str] | None,
        as_of: str | None = None,
        dealt_by_day: bool = False,
    ) -> dict:
        """Write the full new content of the touched days; record the plan.

        ``as_of`` is kept in the manifest: up to when the table has seen its source.

        ``days`` lists the days whose content ``df`` replaces (days of ``days``
        absent from ``df`` become empty).  ``None`` replaces the whole table.

        With ``dealt_by_day`` the rows of a day already lie in few tasks, sorted by the
        day column that ``df`` then has, and are written from there as they are.
        """
        # A fresh folder per attempt: a run staged again after a stop never
        # writes over files of an earlier attempt.
        data_rel = f"_data/{token}/{uuid.uuid4().hex[:12]}"
        out = df if dealt_by_day else df.withColumn(self.day_col, F.to_date(F.col(self.ts_col)))
        out = out.withColumn(PART, F.col(self.day_col))
        df = df.drop(self.day_col) if dealt_by_day else df
        # Rebalance on the day: files per day follow the data size, and a
        # heavy day is split across tasks instead of landing on one.
        (
            (out if dealt_by_day else out.hint("rebalance", PART))
            .write.mode("error")
            .partitionBy(PART)
            .parquet(f"{self.path}/{data_rel}")
        )
        prefix = PART + "="
        staged = {
            name[len(prefix):]: f"{data_rel}/{name}"
            for name in self.fs.list_dirs(f"{self.path}/{data_rel}")
            if name.startswith(prefix)
        }
        full = days is None
        touched = set(staged) | (set(self.days()) if full else set(days))
        schema = df.schema if full else merged_schema(self.schema(), df.schema)
        plan = {
            "days": sorted(touched),
            "staged": staged,
            "full": full,
            "base": (self.manifest() or {}).get("version", 0),
            "as_of": as_of,
            "schema": json.loads(schema.json()),
        }
        self.fs.write_json(f"{self.run_dir(token)}/plan.json", plan)
        return plan

    def publish(self, token: str) -> bool:
        """Make run ``token`` visible in one step; True when it is live."""
        state = self.run_state(token)
        m = self.manifest() or {"days": {}, "version": 0}
        if state == "done":
            self.fs.write_text(f"{self.run_dir(token)}/committed", m["generation"])
            return True
        if state is None:
            raise FileNotFoundError(f"run {token} has no plan for the table as it is now")
        plan = self.fs.read_json(f"{self.run_dir(token)}/plan.json")
        live = {} if plan["full"] else dict(m["days"])
        generation = uuid.uuid4().hex if plan["full"] else m["generation"]
        for day in plan["days"]:
            live.pop(day, None)
        live.update(plan["staged"])
        self.fs.write_json(
            f"{self.path}/_manifest.json",
            {
                "schema": plan["schema"],
                "days": live,
                "version": m["version"] + 1,
                "generation": generation,
                "as_of": plan["as_of"] if plan["full"] else plan["as_of"] or m.get("as_of"),
                # Tells a run that was published but stopped before marking
                # itself committed.
                "run": token,
            },
        )
        self.fs.write_text(f"{self.run_dir(token)}/committed", generation)
        return True
