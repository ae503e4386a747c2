"""Source reads, seed loads and whole-table writes.

``write_table`` rebuilds a table in full: the new version is written beside
the old one and swapped in only after the write succeeded, so a failing job
(for example a contract guard raising mid-write) leaves the previous table in
place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopmart.sources.fs import FileSystem


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the raw source table ``name`` stored as Parquet below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def load_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load a CSV with a header line under declared types, without inference.

    Any value that does not parse as its declared type aborts the read.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .csv(path)
    )


def with_descriptions(df: DataFrame, columns: dict[str, str] | None) -> DataFrame:
    """Attach column descriptions as field metadata (kept in the Parquet footer)."""
    if not columns:
        return df
    for name, text in columns.items():
        if name in df.columns:
            df = df.withMetadata(name, {"comment": text})
    return df


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored at ``path``.

    A replacement that stopped after the old version was moved aside is
    finished first: its new version was complete by then.
    """
    fs = FileSystem(spark)
    path = path.rstrip("/")
    if fs.exists(path):
        return True
    parent, name = path.rsplit("/", 1)
    folders = set(fs.list_dirs(parent))
    for folder in sorted(folders):
        token = folder.removeprefix(f"{name}.__replaced-")
        staged = f"{name}.__staging-{token}"
        if token != folder and staged in folders:
            fs.rename(f"{parent}/{staged}", path)
            return True
    return False


def write_table(
    df: DataFrame,
    path: str,
    description: str | None = None,
    columns: dict[str, str] | None = None,
    partition_by: str | None = None,
) -> None:
    """Replace the table at ``path`` with ``df``, keeping descriptions.

    The data is written to a staging folder first and then moved in place, so
    readers never see a half-written table and a failed write changes nothing.
    The previous version is moved aside to ``<path>.__replaced-<id>`` rather
    than deleted; removing old versions is left to storage housekeeping.
    """
    spark = df.sparkSession
    fs = FileSystem(spark)
    path = path.rstrip("/")
    token = uuid.uuid4().hex[:12]
    staging = f"{path}.__staging-{token}"
    writer = with_descriptions(df, columns).write.mode("error")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(staging)
    fs.write_json(
        f"{staging}/_table.json",
        {"description": description, "columns": columns or {}},
    )
    if table_exists(spark, path):
        fs.rename(path, f"{path}.__replaced-{token}")
    fs.rename(staging, path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    table_exists(spark, path)
    return spark.read.parquet(path)


def table_description(spark: SparkSession, path: str) -> dict | None:
    return FileSystem(spark).read_json(f"{path.rstrip('/')}/_table.json")
