"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Each level looks only at texts that still share everything with another text, so the full
content of a text is hashed only when its length and its beginning are not unique.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.llm.common import HashFilter, broadcast

# ASCII white space, which does not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\f\r"
PREFIX_CHARS = 128


def normalized(text: Column) -> Column:
    """The text without ASCII white space; a null text is an empty one."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _shared(hashes: DataFrame, bits: int) -> HashFilter:
    """The hashes that more than one row has."""
    name = hashes.columns[0]
    return HashFilter.of(hashes.groupBy(name).count().where("count > 1").select(name), bits)


def _in(spark: SparkSession, members: HashFilter, hashed: Column) -> Column:
    shared = broadcast(spark, members)

    @F.pandas_udf("boolean")
    def contains(values: pd.Series) -> pd.Series:
        return pd.Series(shared.value.contains(values.to_numpy(dtype=np.int64)))

    return contains(hashed)


def find_copies(docs: DataFrame, filter_bits: int = 26) -> DataFrame:
    """Decide for every row of ``docs`` which row of its group of equal texts stays.

    Texts are equal when they are identical without ASCII white space.  Of equal texts the
    one with the most code points stays, then the one with the smallest ``doc_id``.

    All columns of ``docs`` but ``text`` pass through; added are ``keep_id``, ``group_size``
    and ``kept``.  A null text equals an empty one.  A row without ``doc_id`` loses against
    rows that have one; where no row of a group has an id, ``keep_id`` is null and all rows
    are kept.  Rows that repeat an id count one by one and share that id's decision.  An
    empty table gives an empty result.  Input columns named like an added one are replaced.

    Two sets of fixed size (``2 ** filter_bits`` bits) tell which texts a level passes on;
    a false hit costs one more hash and never changes the result.
    """
    spark = docs.sparkSession
    docs = docs.drop("keep_id", "group_size", "kept")
    own = "__own_"
    plain = docs.withColumn(own + "text", normalized(F.col("text")))
    by_length = F.xxhash64(F.length(own + "text"))
    by_prefix = F.xxhash64(F.length(own + "text"), F.substring(own + "text", 1, PREFIX_CHARS))

    lengths = _shared(plain.select(by_length.alias("h")), filter_bits)
    same_length = plain.select(by_length.alias("length"), by_prefix.alias("h")).where(
        _in(spark, lengths, F.col("length"))
    )
    prefixes = _shared(same_length.select("h"), filter_bits)

    rows = plain.withColumn(own + "open", _in(spark, prefixes, by_prefix)).select(
        *[c for c in docs.columns if c != "text"],
        F.length(F.coalesce("text", F.lit(""))).alias(own + "chars"),
        F.when(F.col(own + "open"), F.sha2(own + "text", 256)).alias(own + "hash"),
    )
    order = F.struct(F.col("doc_id").isNotNull(), F.col(own + "chars"), -F.col("doc_id"))
    groups = (
        rows.where(F.col(own + "hash").isNotNull())
        .groupBy(own + "hash")
        .agg(F.max_by("doc_id", order).alias(own + "keep"), F.count("*").alias(own + "size"))
        .where(F.col(own + "size") > 1)
    )
    # Most texts are unique and have no hash; a key of their own spreads them over the tasks.
    alone = F.concat(F.lit("-"), F.hex(F.xxhash64("doc_id")))
    joined = rows.withColumn(own + "hash", F.coalesce(own + "hash", alone)).join(groups, own + "hash", "left")
    keep = F.when(F.col(own + "size").isNull(), F.col("doc_id")).otherwise(F.col(own + "keep"))
    return (
        joined.withColumn("keep_id", keep)
        .withColumn("group_size", F.coalesce(own + "size", F.lit(1)).cast("long"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .drop(own + "chars", own + "hash", own + "keep", own + "size")
    )


def exact_copies(spark: SparkSession, source_root: str) -> DataFrame:
    """Every document with its group of equal texts and the digest of its normalized text."""
    docs = spark.read.parquet(f"{source_root}/documents.parquet").select("doc_id", "text")
    digest = F.sha2(normalized(F.col("text")), 256)
    return find_copies(docs.withColumn("text_sha256", digest)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )
