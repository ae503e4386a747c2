"""Data checks that return failure counts, contracts and gates.

A check describes what a violation is.  ``run_checks`` evaluates a list of them
over one table with as few passes as possible: every row-level and
distinct-value check is fused into a single aggregation, key checks take one
grouped aggregation each, and referential checks one anti-join each.  The result
is one row per check: ``check, severity, failures, status`` where ``status`` is
``pass`` when nothing failed and the check's severity otherwise.

Counting rules: not-null, range, expression and referential checks count
offending rows; unique and accepted-values checks count distinct offending
values; the primary-key check counts repeated values plus one for NULL.  NULL
passes every check except the not-null ones.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ERROR = "error"
WARN = "warn"


class QualityGateError(RuntimeError):
    """Raised by ``gate`` when an error-level check failed."""


class ContractError(ValueError):
    """Raised when a table does not match its declared columns."""


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _expr(c) -> Column:
    return F.expr(c) if isinstance(c, str) else c


@dataclass
class Check:
    name: str
    kind: str
    severity: str = WARN
    column: str | None = None
    where: Column | None = None
    condition: Column | None = None
    values: tuple = ()
    min_value: float | None = None
    max_value: float | None = None
    expected: int | None = None
    parent: DataFrame | None = field(default=None, repr=False)
    parent_field: str | None = None

    # Row-level checks are decided by one row at a time.
    def is_row_level(self) -> bool:
        return self.kind in ("not_null", "expression", "range")

    def violation(self) -> Column:
        """Predicate that is true on an offending row (row-level checks)."""
        if self.kind == "not_null":
            pred = F.col(self.column).isNull()
        elif self.kind == "expression":
            pred = ~_expr(self.condition)
        elif self.kind == "range":
            c = F.col(self.column)
            parts = []
            if self.min_value is not None:
                parts.append(c < F.lit(self.min_value))
                if isinstance(self.min_value, (int, float)):
                    # NaN sorts above every number, so no minimum would find it.
                    parts.append(F.isnan(c))
            if self.max_value is not None:
                parts.append(c > F.lit(self.max_value))
            pred = reduce(lambda a, b: a | b, parts)
        else:
            raise ValueError(f"{self.kind} is not a row-level check")
        if self.where is not None:
            pred = _expr(self.where) & pred
        return F.coalesce(pred, F.lit(False))


def not_null(column: str, severity: str = WARN, name: str | None = None, where=None) -> Check:
    return Check(name or f"{column}_not_null", "not_null", severity, column=column, where=where)


def unique(column: str, severity: str = WARN, name: str | None = None, where=None) -> Check:
    return Check(name or f"{column}_unique", "unique", severity, column=column, where=where)


def primary_key(column: str, severity: str = ERROR, name: str | None = None, where=None) -> Check:
    return Check(name or f"{column}_primary_key", "primary_key", severity, column=column, where=where)


def accepted_values(
    column: str, values, severity: str = WARN, name: str | None = None, where=None
) -> Check:
    return Check(
        name or f"{column}_accepted", "accepted_values", severity, column=column,
        values=tuple(values), where=where,
    )


def relationships(
    column: str, parent: DataFrame, field_name: str, severity: str = WARN,
    name: str | None = None, where=None,
) -> Check:
    return Check(
        name or f"{column}_in_parent", "relationships", severity, column=column,
        parent=parent, parent_field=field_name, where=where,
    )


def expression_is_true(condition, name: str, severity: str = WARN, where=None) -> Check:
    return Check(name, "expression", severity, condition=condition, where=where)


def between(
    column: str, min_value=None, max_value=None, severity: str = WARN,
    name: str | None = None, where=None,
) -> Check:
    suffix = f"min_{min_value}" if max_value is None else f"between_{min_value}_{max_value}"
    return Check(
        name or f"{column}_{suffix}", "range", severity, column=column,
        min_value=min_value, max_value=max_value, where=where,
    )


def row_count_equals(n: int, severity: str = WARN, name: str | None = None) -> Check:
    return Check(name or f"row_count_{n}", "row_count", severity, expected=n)


# ---- evaluation --------------------------------------------------------------

def _result_row(name: str, severity: str, failures: Column) -> Column:
    return F.struct(
        F.lit(name).alias("check"),
        F.lit(severity).alias("severity"),
        failures.cast("bigint").alias("failures"),
    )


def _fused(df: DataFrame, checks: list[Check]) -> DataFrame | None:
    """All row-level, accepted-values and row-count checks in one aggregation."""
    aggs, rows = [], []
    for i, chk in enumerate(checks):
        alias = f"_c{i}"
        if chk.is_row_level():
            aggs.append(F.count_if(chk.violation()).alias(alias))
        elif chk.kind == "accepted_values":
            c = F.col(chk.column)
            bad = c.isNotNull() & ~c.isin([F.lit(v) for v in chk.values])
            if chk.where is not None:
                bad = bad & _expr(chk.where)
            aggs.append(F.count_distinct(F.when(bad, c)).alias(alias))
        elif chk.kind == "row_count":
            aggs.append(
                F.when(F.count(F.lit(1)) != F.lit(chk.expected), 1).otherwise(0).alias(alias)
            )
        else:
            continue
        rows.append(_result_row(chk.name, chk.severity, F.col(alias)))
    if not aggs:
        return None
    return df.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _keyed(df: DataFrame, chk: Check) -> DataFrame:
    """Unique / primary-key check: one grouped aggregation on the column."""
    src = df.where(_expr(chk.where)) if chk.where is not None else df
    key = F.col(chk.column)
    counts = src.groupBy(key.alias("k")).agg(F.count(F.lit(1)).alias("n"))
    if chk.kind == "unique":
        failures = F.count_if(F.col("k").isNotNull() & (F.col("n") > 1))
    else:
        failures = F.count_if(F.col("k").isNull() | (F.col("n") > 1))
    return counts.agg(failures.alias("f")).select(
        _result_row(chk.name, chk.severity, F.col("f")).alias("r")
    ).select("r.*")


def _referential(df: DataFrame, chk: Check) -> DataFrame:
    """Rows whose non-NULL key has no parent row (one anti-join)."""
    src = df.where(_expr(chk.where)) if chk.where is not None else df
    parent = chk.parent.select(F.col(chk.parent_field).alias("_parent_key")).distinct()
    orphans = src.where(F.col(chk.column).isNotNull()).join(
        parent, F.col(chk.column) == F.col("_parent_key"), "left_anti"
    )
    return orphans.agg(F.count(F.lit(1)).alias("f")).select(
        _result_row(chk.name, chk.severity, F.col("f")).alias("r")
    ).select("r.*")


def with_status(results: DataFrame) -> DataFrame:
    return results.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    )


def run_checks(df: DataFrame, checks: list[Check], model: str | None = None) -> DataFrame:
    """Evaluate ``checks`` on ``df``: one row per check, in the given order."""
    parts = []
    fused = _fused(df, checks)
    if fused is not None:
        parts.append(fused)
    for chk in checks:
        if chk.kind in ("unique", "primary_key"):
            parts.append(_keyed(df, chk))
        elif chk.kind == "relationships":
            parts.append(_referential(df, chk))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = with_status(out)
    if model is not None:
        out = out.select(F.lit(model).alias("model"), *out.columns)
    return out


def violations(df: DataFrame, chk: Check) -> DataFrame:
    """The offending rows of a row-level check, prefixed by the check name."""
    if not chk.is_row_level():
        raise ValueError(f"{chk.name} is not a row-level check")
    return df.where(chk.violation()).select(F.lit(chk.name).alias("check"), *df.columns)


def failing_rows(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Offending rows of every row-level check, one row per check and row.

    Done as one pass: each row carries the names of the checks it fails, and
    is exploded once per failed check.
    """
    row_checks = [c for c in checks if c.is_row_level()]
    failed = F.filter(
        F.array(*[F.when(c.violation(), F.lit(c.name)) for c in row_checks]),
        lambda x: x.isNotNull(),
    )
    return (
        df.withColumn("_failed", failed)
        .where(F.size("_failed") > 0)
        .select(F.explode("_failed").alias("check"), *df.columns)
    )


def gate(report: DataFrame) -> list:
    """Raise ``QualityGateError`` when any check's status is ``error``.

    Only the failing error rows (a handful at most) reach the driver.
    """
    failed = report.where(F.col("status") == "error").collect()
    if failed:
        names = ", ".join(
            (f"{r['model']}." if "model" in r.asDict() else "") + r["check"] for r in failed
        )
        raise QualityGateError(f"error-level checks failed: {names}")
    return failed


# ---- contracts ---------------------------------------------------------------

def enforce_contract(df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``df`` in the declared column order; raise on any difference.

    A missing, extra or differently typed column is an error.  Nullability is
    not compared (Parquet reads every column back as nullable).
    """
    declared = {f.name: f.dataType for f in schema.fields}
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [n for n in declared if n not in actual]
    extra = [n for n in actual if n not in declared]
    mistyped = [
        f"{n} is {actual[n].simpleString()}, declared {declared[n].simpleString()}"
        for n in declared
        if n in actual and actual[n] != declared[n]
    ]
    problems = []
    if missing:
        problems.append("missing " + ", ".join(missing))
    if extra:
        problems.append("extra " + ", ".join(extra))
    problems.extend(mistyped)
    if problems:
        raise ContractError("; ".join(problems))
    return df.select(*schema.fieldNames())


def require_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """The table unchanged, except that a NULL in ``columns`` aborts the job
    that evaluates it (for example the write)."""
    return df.withColumns(
        {
            c: F.when(
                F.col(c).isNull(), F.raise_error(F.lit(f"NULL in not-null column {c}"))
            ).otherwise(F.col(c))
            for c in columns
        }
    )


# ---- reconciliation and freshness --------------------------------------------

def reconcile_counts(
    parent: DataFrame, child: DataFrame, key: str, declared_col: str,
    child_key_name: str | None = None, count_name: str = "num_of_items_in_order",
) -> DataFrame:
    """Parents without children, child groups without a parent, and parents
    whose declared child count differs from the actual one.

    Both keys are kept under distinct names so each side can be tested.
    """
    child_key_name = child_key_name or f"item_{key}"
    counts = child.groupBy(F.col(key).alias(child_key_name)).agg(
        F.count(F.lit(1)).alias(count_name)
    )
    joined = parent.join(counts, F.col(key) == F.col(child_key_name), "full_outer")
    return joined.where(
        F.col(child_key_name).isNull()
        | F.col(key).isNull()
        | (F.col(declared_col) != F.col(count_name))
    ).select(*parent.columns, child_key_name, count_name)


def freshness(
    df: DataFrame, col: str, as_of: list, warn_after_seconds: int, error_after_seconds: int
) -> DataFrame:
    """Age of the newest row at each check instant and its grade.

    One aggregation finds the newest value; the check instants are literals.
    An empty table has no newest value and is an error.
    """
    newest = df.agg(F.max(col).alias("max_loaded_at"))
    rows = newest.select(
        F.explode(F.array(*[F.lit(t).cast("timestamp_ntz") for t in as_of])).alias("as_of"),
        "max_loaded_at",
    )
    age = F.timestamp_diff("SECOND", F.col("max_loaded_at"), F.col("as_of"))
    return rows.select(
        "as_of",
        "max_loaded_at",
        age.alias("age_seconds"),
        F.when(F.col("max_loaded_at").isNull() | (age > error_after_seconds), "error")
        .when(age > warn_after_seconds, "warn")
        .otherwise("pass")
        .alias("status"),
    )


def offending_values(df: DataFrame, chk: Check) -> DataFrame:
    """What a keyed, accepted-values, referential or row-count check reports.

    * unique: ``(value, occurrences)`` of repeated non-NULL values;
    * primary key: ``(primary_key, occurrences)`` for NULL (all NULLs as one
      row) and repeated values;
    * accepted values: ``(value, occurrences)`` of non-NULL values outside
      the list;
    * relationships: the child rows whose non-NULL key has no parent;
    * row count: one row ``(n)`` when the count differs from the expected one.
    """
    src = df.where(_expr(chk.where)) if chk.where is not None else df
    if chk.kind == "unique":
        return (
            src.where(F.col(chk.column).isNotNull())
            .groupBy(F.col(chk.column).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
        )
    if chk.kind == "primary_key":
        return (
            src.groupBy(F.col(chk.column).alias("primary_key"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("primary_key").isNull() | (F.col("occurrences") > 1))
        )
    if chk.kind == "accepted_values":
        c = F.col(chk.column)
        return (
            src.where(c.isNotNull() & ~c.isin([F.lit(v) for v in chk.values]))
            .groupBy(c.alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
        )
    if chk.kind == "relationships":
        parent = chk.parent.select(F.col(chk.parent_field).alias("_parent_key")).distinct()
        return src.where(F.col(chk.column).isNotNull()).join(
            parent, F.col(chk.column) == F.col("_parent_key"), "left_anti"
        )
    if chk.kind == "row_count":
        return src.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") != F.lit(chk.expected))
    return violations(df, chk).drop("check")
