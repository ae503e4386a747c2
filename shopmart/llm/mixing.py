"""Mix sources to target weights with exact, repeatable cuts.

Every document gets a hash-random key.  Within a source, documents are ordered by that key
and their sizes are summed up along the order; the mix takes documents until the source's
budget is reached, in whole epochs first.  All steps are DataFrame operations.

Keys are spread evenly over the 64-bit range, so equal ranges of keys hold equal shares of a
source.  A source, however large, is therefore summed in many ranges: one total per range,
then a running sum inside each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmart.llm.common import store

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_RANGE = 2_000


def n_words(text: Column) -> Column:
    """Number of words, split at ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, cycle: int = 3, most_epochs: int = 3) -> DataFrame:
    """The budget of every source, from one row per source with its size.

    Sources in code point order, null last, weigh 1, 2, ... ``cycle``, repeating, and share
    the total size.  No source gets more than ``most_epochs`` times its own size; what is
    cut off is shared by weight among the others.  In order of size per weight the limited
    sources come first, so one pass of running sums finds where the limit stops to bind.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    by_room = Window.orderBy("room", F.col("source").isNull(), "source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    weighed = sizes.withColumn("weight", (F.row_number().over(ordered) - 1) % cycle + 1)
    weighed = weighed.withColumn("room", F.col("source_size") * most_epochs / F.col("weight"))
    shared = (
        weighed.withColumn("limited", F.coalesce(F.sum(F.col("source_size") * most_epochs).over(before), F.lit(0)))
        .withColumn("weight_left", F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("total", F.sum("source_size").over(whole))
        .withColumn("level", (F.col("total") - F.col("limited")) / F.col("weight_left"))
    )
    # The level at the first source that stays below its limit holds for all after it.  Sources
    # with equal room are told apart by their place in the order.
    shared = shared.withColumn("place", F.row_number().over(by_room))
    free = F.min(F.when(F.col("room") >= F.col("level"), F.struct("place", "level"))).over(whole)
    return shared.withColumn("free", free).select(
        "source",
        "source_size",
        F.when(F.col("place") < F.col("free.place"), F.col("source_size") * F.lit(float(most_epochs)))
        .otherwise(F.least(F.col("weight") * F.col("free.level"), F.col("source_size") * F.lit(float(most_epochs))))
        .alias("target"),
    )


def plan_mix(docs: DataFrame, cycle: int = 3, most_epochs: int = 3) -> DataFrame:
    """How many words the mix takes of every document of ``docs``.

    Needs ``doc_id``, ``source`` and ``text``.  Returns ``doc_id``, ``source``, ``size``
    (words), ``source_size``, ``target`` (the source's budget), ``taken`` and ``key``.
    Where ``taken`` is above ``size``, the document repeats; the one document in which the
    budget ends gives only its first words, so a source's taken words are its budget,
    rounded down.

    A null or empty text has size 0 and nothing is taken of it.  Rows
    without a source form a source of their own.  Equal rows have equal keys and are cut in
    no particular order, which leaves the same set of rows.  The keys depend on the row's
    id and text alone, so another run takes the same documents.  An empty table gives an
    empty result; other columns are ignored.
    """
    sized = store(
        docs.select(
            "doc_id",
            "source",
            n_words(F.col("text")).alias("size"),
            F.xxhash64("doc_id", "text").alias("key"),
        ),
        "mix-sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(totals.select("source", "source_size"), cycle, most_epochs)
    # Ranges of the key space per source, by its number of rows.
    ranges = totals.select("source", F.ceil(F.col("rows") / ROWS_PER_RANGE).alias("ranges"))
    key_share = (F.shiftrightunsigned("key", 11).cast("double")) / F.lit(float(1 << 53))
    placed = _join_source(sized, ranges).withColumn("range", F.floor(key_share * F.col("ranges")))

    per_range = placed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_range.select(
        "source", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("start")
    )
    starts = _join_source(starts, targets)
    in_range = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
    summed = placed.withColumn("inside", F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, 0)))
    return _cut(_join_source(summed, starts, "range"))


def _join_source(rows: DataFrame, by_source: DataFrame, *also: str) -> DataFrame:
    """Equi-join that also matches the null source."""
    right = by_source.select([F.col(c).alias("__" + c) for c in by_source.columns])
    on = F.col("source").eqNullSafe(F.col("__source"))
    for name in also:
        on = on & (F.col(name) == F.col("__" + name))
    joined = rows.join(right, on)
    names = [c for c in by_source.columns if c != "source" and c not in also]
    return joined.select(*rows.columns, *[F.col("__" + c).alias(c) for c in names])


def _cut(rows: DataFrame) -> DataFrame:
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.floor(F.col("target") - F.col("epochs") * F.col("source_size"))
    before = F.col("start") + F.col("inside") - F.col("size")
    again = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - before))
    return (
        rows.withColumn("epochs", epochs)
        .withColumn("rest", rest)
        .withColumn("taken", (F.col("epochs") * F.col("size") + again).cast("long"))
        .select("doc_id", "source", "size", "source_size", "target", "taken", "key")
    )


def mix_documents(docs: DataFrame, cycle: int = 3, most_epochs: int = 3) -> DataFrame:
    """The documents of the mix: one row for every time that the mix takes a document.

    Columns stay as they are, but for the document in which a source's budget ends: its
    text stops after the last word taken, and ``n_chars``, if there, counts what is left.
    Rows with equal ids and texts share evenly what the mix takes of them.
    """
    plan = plan_mix(docs, cycle, most_epochs).where("taken > 0")
    shares = plan.groupBy(F.col("key").alias("__key")).agg(
        F.floor(F.avg("taken")).cast("long").alias("__taken"), F.max("size").alias("__size")
    )
    rest = F.col("__taken") % F.col("__size")
    parts = F.concat(
        F.array_repeat(F.lit(None).cast("long"), F.floor(F.col("__taken") / F.col("__size")).cast("int")),
        F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<bigint>")),
    )
    # Words with the white space before them, so that a cut text keeps its spacing.
    pieces = F.regexp_extract_all("text", F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"), F.lit(1))
    cut = F.array_join(F.slice(pieces, F.lit(1), F.col("__words").cast("int")), "")
    taken = (
        docs.withColumn("__key", F.xxhash64("doc_id", "text"))
        .join(shares, "__key")
        .withColumn("__words", F.explode(parts))
        .withColumn("text", F.when(F.col("__words").isNull(), F.col("text")).otherwise(cut))
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("__words").isNull(), F.col("n_chars")).otherwise(F.length("text"))
        taken = taken.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return taken.select(docs.columns)


def mixed_sources(spark: SparkSession, source_root: str) -> DataFrame:
    """The mixing plan for every document: its source's budget and the words taken of it."""
    docs = spark.read.parquet(f"{source_root}/documents.parquet")
    return plan_mix(docs).select("doc_id", "size", "source_size", "target", "taken")
