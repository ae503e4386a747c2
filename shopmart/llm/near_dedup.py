"""Near duplicates with an LSH forest over MinHash signatures.

Every text's set of word shingles gets a MinHash signature.  A tree of the forest is one sort
order of all signatures, by its own sequence of hash values.  Texts with a long common prefix
lie side by side there and are candidates; where a region of an order is crowded, a longer
prefix is asked for, so that no text meets a whole crowd.  Candidates are compared on
their full shingle sets, and confirmed links join texts into components.  Texts that stay
outside the main component of their region are then looked up among all sets, exactly, so
that a crowd hides no link.

Texts with equal shingle sets are one class with one member in the forest, so thousands of
copies cost no more than one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopmart.llm.common import HashFilter, broadcast, slices, store
from shopmart.llm.components import connected_components
from shopmart.llm.hashing import mix, shingles

TREES = 16
# Hash values in a common prefix: at first, and one more level in crowded regions.
DEPTH = 4
CROWD = 1000

_draw = np.random.default_rng(7)
_LOW, _HIGH = (_draw.integers(0, 1 << 32, (TREES * DEPTH, 1), dtype=np.uint32) | np.uint32(1) for _ in range(2))


def _signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a set, without a limit on its size."""
    least = np.full(len(_LOW), 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(hashes), 4096):
        part = hashes[start : start + 4096]
        low, high = part.astype(np.uint32), (part >> np.uint64(32)).astype(np.uint32)
        values = low * _LOW
        values ^= high * _HIGH
        np.minimum(least, values.min(axis=1), out=least)
    return least


def sign(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a key of the shingle set and its signature, per row."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 2 << 20):
                hashes, bounds = shingles(batch["text"], width)
                sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                keys = np.array([mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
                signed = np.stack([_signature(s) for s in sets]).view(np.int32)
                ends = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * signed.shape[1])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                        "set_key": pa.array(keys.view(np.int64)),
                        "signature": pa.ListArray.from_arrays(ends, pa.array(signed.ravel())),
                    }
                )

    schema = "doc_id long, n_shingles long, set_key long, signature array<int>"
    return docs.select("doc_id", "text").mapInArrow(read, schema)


def forest_regions(signed: DataFrame) -> DataFrame:
    """Where texts share a prefix with others: one row per text and region.

    ``signed`` has ``doc_id`` and ``signature``.  Returns ``doc_id``, ``region``, ``next`` (what
    follows the prefix), ``first`` (the region's smallest id) and ``texts`` (its size).
    """
    labels = [
        F.struct(
            F.xxhash64(F.lit(tree), F.slice("signature", tree * DEPTH + 1, DEPTH)).alias("region"),
            F.xxhash64(F.slice("signature", (tree + 1) % TREES * DEPTH + 1, DEPTH)).alias("next"),
        )
        for tree in range(TREES)
    ]
    places = signed.select("doc_id", F.explode(F.array(*labels)).alias("at")).select("doc_id", "at.*")
    regions = places.groupBy("region").agg(F.min("doc_id").alias("first"), F.count("*").alias("texts"))
    return places.join(regions.where("texts > 1"), "region")


def candidate_pairs(places: DataFrame) -> DataFrame:
    """Pairs ``a`` > ``b`` of texts that are neighbours in some order of the forest.

    In every region, each text meets its neighbour in the order, which shares the longest
    prefix, and the region's first text.  In a region of three, the outer two meet as well,
    as the first text may lie between them.
    """
    deeper = F.when(F.col("texts") > CROWD, F.xxhash64("region", "next")).otherwise(F.col("region"))
    order = Window.partitionBy("part").orderBy("next", "doc_id")
    near = places.withColumn("part", deeper).withColumn("neighbour", F.lag("doc_id").over(order))
    near = near.withColumn("outer", F.when(F.col("texts") == 3, F.lag("doc_id", 2).over(order)))
    others = F.explode(F.array_distinct(F.array("first", "neighbour", "outer"))).alias("other")
    return (
        near.select("doc_id", others)
        .where("other <> doc_id")
        .select(F.greatest("doc_id", "other").alias("a"), F.least("doc_id", "other").alias("b"))
        .distinct()
    )


def stragglers(places: DataFrame, components: DataFrame) -> DataFrame:
    """Texts that did not join the largest component of a region of four texts or more.

    In smaller regions every text has met every other one.
    """
    found = places.where("texts > 3").join(components, F.col("doc_id") == F.col("node"), "left")
    found = found.select("region", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    sizes = found.groupBy("region", "component").count()
    largest = sizes.groupBy("region").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    return found.join(largest, "region").where("component <> main").select("doc_id").distinct()


def _set_blocks(sets: DataFrame, most_hashes: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Sets in blocks of bounded size: ids, sizes, and all hashes with their set's number, sorted."""
    ids, found, size = [], [], 0
    for row in sets.toLocalIterator():
        ids.append(row["doc_id"])
        found.append(np.array(row["shingles"], dtype=np.int64))
        size += len(found[-1])
        if size >= most_hashes:
            yield _index(ids, found)
            ids, found, size = [], [], 0
    if ids:
        yield _index(ids, found)


def _index(ids: list[int], found: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    sizes = np.array([len(x) for x in found])
    hashes, owners = np.concatenate(found), np.repeat(np.arange(len(found), dtype=np.int32), sizes)
    order = np.argsort(hashes, kind="stable")
    return np.array(ids, dtype=np.int64), sizes, hashes[order], owners[order]


def links_of(queries: DataFrame, sets: DataFrame, percent: int, block_hashes: int = 2_000_000) -> DataFrame:
    """All links between the query sets and any set, by exact counts of common shingles.

    The queries are read in blocks of bounded size; every set is looked up in a block once.
    """
    links = None
    for block in _set_blocks(queries, block_hashes):
        shared = broadcast(sets.sparkSession, block)

        def look_up(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, sizes, hashes, owners = shared.value
            for batch in batches:
                a, b = [], []
                for doc_id, own in zip(batch["doc_id"].to_pylist(), batch["shingles"], strict=True):
                    own = own.values.to_numpy()
                    first, last = np.searchsorted(hashes, own, "left"), np.searchsorted(hashes, own, "right")
                    counts = last - first
                    hits = np.repeat(last - np.cumsum(counts), counts) + np.arange(counts.sum())
                    both = np.bincount(owners[hits], minlength=len(ids))
                    linked = ids[both * 100 >= (sizes + len(own) - both) * percent]
                    a.extend([doc_id] * len(linked))
                    b.extend(linked.tolist())
                yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

        # One link of a query to every other component would do; stored, blocks are freed.
        found = store(sets.mapInArrow(look_up, "a long, b long").where("a <> b"), "straggler-links")
        links = found if links is None else links.union(found)
    return links if links is not None else sets.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b")).limit(0)


def shingle_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """The full shingle sets of the rows whose ``doc_id`` is in ``ids``."""
    wanted = broadcast(docs.sparkSession, HashFilter.of(ids.select(F.xxhash64("doc_id"))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            chosen = whole.filter(pa.array(wanted.value.contains(whole["id_hash"].to_numpy())))
            for batch in slices(chosen, "text", 2 << 20):
                hashes, bounds = shingles(batch["text"], width)
                sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "shingles": pa.array(sets, pa.list_(pa.int64()))}
                )

    hashed = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("id_hash"))
    return hashed.mapInArrow(read, "doc_id long, shingles array<bigint>").join(ids, "doc_id", "left_semi")


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets share at least ``percent`` percent of their union."""
    of_a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    of_b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - both
    return pairs.join(of_a, "a").join(of_b, "b").where(both * 100 >= union * percent).select("a", "b")


def find_near_copies(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """The component of near copies of every row of ``docs`` (``doc_id`` bigint, ``text``).

    Words are split at ASCII white space, A-Z lower-cased.  A text is the set of its runs of
    ``width`` words; with fewer words, the whole text is its only run.  Texts are linked when
    their sets share at least ``percent`` percent of their union.

    Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (smallest id that
    links lead to, the own included) and ``kept`` (the ids are equal).  Null texts and texts
    without words have no set, link with nothing and are kept.  Rows without an id are kept
    and have no component of their own; rows that repeat an id share its fate.  Other columns
    are ignored, and an empty table gives an empty result.
    """
    signed = store(sign(docs, width), "signatures")
    with_words = signed.where("n_shingles > 0 and doc_id is not null")
    classes = store(with_words.groupBy("set_key").agg(F.min("doc_id").alias("doc_id")), "classes")
    one_each = with_words.join(classes, ["set_key", "doc_id"], "left_semi").dropDuplicates(["doc_id"])
    places = store(forest_regions(one_each.select("doc_id", "signature")), "forest")
    pairs = store(candidate_pairs(places), "candidates")
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = store(shingle_sets(docs, ids, width).dropDuplicates(["doc_id"]), "shingle-sets")
    links = store(confirm(pairs, sets, percent), "confirmed")
    late = stragglers(places, connected_components(links))
    more = links_of(sets.join(late, "doc_id", "left_semi"), sets, percent)
    components = connected_components(links.union(more))
    of_class = (
        classes.join(components, classes["doc_id"] == components["node"], "left")
        .select("set_key", F.coalesce("component", "doc_id").alias("component_id"))
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "set_key")
        .join(of_class, "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_copies(spark: SparkSession, source_root: str) -> DataFrame:
    """Every document with its component of texts that share 85 percent of their shingles."""
    return find_near_copies(spark.read.parquet(f"{source_root}/documents.parquet"), percent=85)


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """Exactly one row of every component, columns unchanged: the one with the smallest ``doc_id``.

    Rows are told apart by a stored number of their own, so rows that repeat an id or have none
    are compared like others.
    """
    rows = store(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    found = find_near_copies(rows.select(F.col("__row").alias("doc_id"), "text"))
    components = found.select(F.col("doc_id").alias("__row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("first")
    kept = rows.select("__row", "doc_id").join(components, "__row").groupBy("component_id").agg(first)
    return rows.join(kept.select("first.__row"), "__row", "left_semi").select(docs.columns)
