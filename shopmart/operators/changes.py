"""What has changed between two states of a table, told by fingerprints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fingerprint(columns) -> Column:
    """A 64-bit hash of a row's values that also tells which of them are NULL."""
    columns = [F.col(c) if isinstance(c, str) else c for c in columns]
    # The hash passes over NULLs, so ("a", NULL) and (NULL, "a") need the pattern of NULLs.
    nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in columns])
    return F.xxhash64(nulls, *columns)


def fingerprints(rows: DataFrame, key: str, columns, name: str) -> DataFrame:
    """One fingerprint per ``key`` over all its rows, whatever their order; copies count."""
    # Summed as decimals: a sum of 64-bit hashes does not fit in 64 bits.
    total = F.sum(fingerprint(columns).cast("decimal(20,0)"))
    return rows.groupBy(key).agg(total.alias(name))


def changed_keys(before: DataFrame, now: DataFrame, key: str) -> DataFrame:
    """Keys that were added, removed or have other values in any column, with both states.

    The other columns appear as ``<name>`` (now) and ``_before_<name>``.
    """
    names = [c for c in now.columns if c != key]
    old = before.select(F.col(key).alias("_before_key"), *[F.col(c).alias(f"_before_{c}") for c in names])
    joined = now.join(old, F.col(key) == F.col("_before_key"), "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_before_{c}")) for c in names])
    present = F.col(key).isNotNull() & F.col("_before_key").isNotNull()
    return joined.where(~(present & same)).withColumn(key, F.coalesce(key, "_before_key")).drop("_before_key")
