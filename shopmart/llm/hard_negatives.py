"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

The index is an inverted multi-index.  Every vector is cut in two halves, each half has a codebook,
and a pair of codes is a cell.  A cell's rows score at most the sum of two half bounds: the
anchor's product with the code, plus the code's radius times the anchor's length.  An anchor visits
cells in order of that sum, taken from a heap over the two sorted lists of half bounds, and stops
when no cell left can hold a row that its windows still need.  What it returns is therefore exact.

Rows lie in shards of bounded size and anchors in blocks of bounded size; each task searches one
shard for one block, and Spark merges the few rows that every shard returns.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmart.llm.common import broadcast, store

SHARD_ROWS = 8_192
BLOCK_ANCHORS = 1_024
# The codebooks are fitted to this many rows; every row is indexed.
SAMPLE_ROWS = 4_096
CODES = 16
# Rows of several cells are scored in one product, at least so many at a time.
ROWS_AT_ONCE = 512
POSITIVES, NEGATIVES = 5, 10
# A negative scores between these shares of the positive's score, in percent.
LEAST_SHARE, MOST_SHARE = 30, 90

FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def fit_codes(half: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Codes of one half: centres of the sample after some rounds of k-means."""
    codes = half[np.linspace(0, len(half) - 1, min(CODES, len(half))).astype(int)]
    for _ in range(rounds):
        nearest = nearest_code(half, codes)
        codes = np.array([half[nearest == c].mean(axis=0) if (nearest == c).any() else codes[c] for c in range(len(codes))])
    return codes


def nearest_code(half: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.argmin((codes**2).sum(axis=1) - 2 * half @ codes.T, axis=1)


@dataclass
class Range:
    """The best ``count`` rows with scores from ``least`` to ``most``."""

    least: float
    most: float
    count: int


class MultiIndex:
    """The rows of one shard by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codes: list[np.ndarray]):
        middle = vectors.shape[1] // 2
        halves = (vectors[:, :middle], vectors[:, middle:])
        own = [nearest_code(h, c) for h, c in zip(halves, codes, strict=True)]
        self._codes, self._middle = codes, middle
        self._radii = []
        for half, code, mine in zip(halves, codes, own, strict=True):
            radii = np.zeros(len(code))
            np.maximum.at(radii, mine, np.sqrt(((half - code[mine]) ** 2).sum(axis=1)))
            self._radii.append(radii)
        cell = own[0] * len(codes[1]) + own[1]
        order = np.lexsort((ids, cell))
        self.ids, self.labels, self._vectors = ids[order], labels[order], vectors[order]
        self._starts = np.searchsorted(cell[order], np.arange(len(codes[0]) * len(codes[1]) + 1))

    def cells(self, anchor: np.ndarray):
        """Upper bound and row range of every filled cell, highest bound first."""
        bounds, orders = [], []
        for half, code, radii in zip((anchor[: self._middle], anchor[self._middle :]), self._codes, self._radii, strict=True):
            bound = code @ half + radii * np.sqrt(half @ half)
            orders.append(np.argsort(-bound))
            bounds.append(bound[orders[-1]])
        first, second = bounds
        # Sums lose some of their last digits; the bound must not end up too low.
        slack = 1 + 1e-9 * (abs(first).max() + abs(second).max())
        heap = [(-(first[0] + second[0]), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if i + 1 < len(first) and j == 0:
                heapq.heappush(heap, (-(first[i + 1] + second[0]), i + 1, 0))
            if j + 1 < len(second):
                heapq.heappush(heap, (-(first[i] + second[j + 1]), i, j + 1))
            cell = orders[0][i] * len(second) + orders[1][j]
            if self._starts[cell] < self._starts[cell + 1]:
                yield slack - bound, self._starts[cell], self._starts[cell + 1]

    def search(self, anchor: np.ndarray, wanted, windows: list[Range]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window, the best rows of those that ``wanted(labels, ids)`` admits.

        Returns row numbers and scores, highest score first, ties by smaller id.
        """
        best = [(np.empty(0, dtype=np.int64), np.empty(0)) for _ in windows]
        waiting: list[np.ndarray] = []
        cells = self.cells(anchor)
        while True:
            cell = next(cells, None)
            if cell is not None:
                waiting.append(np.arange(cell[1], cell[2]))
            if cell is None or sum(map(len, waiting)) >= ROWS_AT_ONCE:
                rows = np.concatenate(waiting) if waiting else np.empty(0, dtype=np.int64)
                rows = rows[wanted(self.labels[rows], self.ids[rows])]
                scores = self._vectors[rows] @ anchor
                best = [self._best(w, *b, rows, scores) for w, b in zip(windows, best, strict=True)]
                waiting = []
            # Certified: whatever is left scores below what every window needs.
            if cell is None or not waiting and all(cell[0] < self._needed(w, b[1]) for w, b in zip(windows, best, strict=True)):
                return best

    def _best(self, window: Range, rows, scores, more_rows, more_scores):
        fits = (more_scores >= window.least) & (more_scores <= window.most)
        rows, scores = np.concatenate([rows, more_rows[fits]]), np.concatenate([scores, more_scores[fits]])
        order = np.lexsort((self.ids[rows], -scores))[: window.count]
        return rows[order], scores[order]

    @staticmethod
    def _needed(window: Range, scores: np.ndarray) -> float:
        return scores[-1] if len(scores) == window.count else window.least


def usable_rows(vectors: DataFrame) -> DataFrame:
    """Rows with an id, a label and a finite vector, with components as whole 256ths."""
    scaled = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where("vec_id is not null and label is not null and size(embedding) > 0").where(finite)
    content = F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector"))
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(content).alias("row")).select("vec_id", "row.*")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    flat = pa.chunked_array([chunk.flatten() for chunk in column.chunks], pa.float64())
    return flat.to_numpy().reshape(len(column), -1)


def _ranges(anchor: dict) -> list[tuple[dict, Range]]:
    """What an anchor looks for: its positives, or negatives for each positive it has."""
    if "positives" not in anchor:
        return [({}, Range(-np.inf, np.inf, POSITIVES))]
    found = []
    for positive in anchor["positives"]:
        least, most = -(-LEAST_SHARE * positive["score"] // 100), MOST_SHARE * positive["score"] // 100
        if least <= most:
            found.append((positive, Range(least, most, NEGATIVES)))
    return found


def _search(rows: DataFrame, anchors: DataFrame, codes, shards: int, blocks: int) -> DataFrame:
    """What every shard of ``rows`` holds for the ranges of every anchor."""

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        found = {name.split()[0]: [] for name in FOUND.split(", ")}
        if len(shard) and len(block):
            index = MultiIndex(shard["vec_id"].to_numpy(), shard["label"].to_numpy(), _matrix(shard["vector"]), codes.value)
            vectors = _matrix(block["anchor_vector"])
            for anchor, vector in zip(block.drop(["anchor_vector"]).to_pylist(), vectors, strict=True):
                own, label = anchor["anchor_id"], anchor["anchor_label"]
                if "positives" in anchor:
                    wanted = lambda labels, ids: labels != label
                else:
                    wanted = lambda labels, ids: (labels == label) & (ids != own)
                sought = _ranges(anchor)
                for (positive, _), (at, scores) in zip(sought, index.search(vector, wanted, [r for _, r in sought]), strict=True):
                    found["anchor_id"] += [own] * len(at)
                    found["positive_id"] += [positive.get("found_id")] * len(at)
                    found["positive_score"] += [positive.get("score")] * len(at)
                    found["found_id"] += index.ids[at].tolist()
                    found["score"] += scores.astype(np.int64).tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})

    def split(column: str, parts: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    placed = rows.withColumn("shard", split("vec_id", shards)).withColumn("block", every(blocks))
    asked = anchors.withColumn("to_block", split("anchor_id", blocks)).withColumn("to_shard", every(shards))
    return placed.groupBy("shard", "block").cogroup(asked.groupBy("to_shard", "to_block")).applyInArrow(search, FOUND)


def _merged(found: DataFrame, count: int) -> DataFrame:
    """The best ``count`` of what all shards found for an anchor and positive, with their ranks."""
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    Needs ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` tells anchors by ``vec_id``.  A score
    is the inner product of two vectors of whole 256ths.  An anchor's positives are the five best
    scored other rows of its label; for each, the result lists the ten best scored rows of
    other labels whose scores lie between 30 and 90 percent of the positive's: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    Equal scores go by smaller id.

    Rows with a null id, label or vector, an empty vector, or a component that is null or not finite
    take no part, nor do vectors of another length than most have.  Of rows with the same id, the one
    with the smallest label and vector counts.  Other columns are ignored; an empty table
    gives an empty result.  Scores beyond 2**53 are rounded to floating point.
    """
    spark = vectors.sparkSession
    rows = store(usable_rows(vectors), "vectors")
    lengths = rows.groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("vector") == (usual["length"] if usual else 0))
    anchors = rows.where(is_anchor).select(
        F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("vector").alias("anchor_vector")
    )
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("vector").toArrow()["vector"]
    if not len(sample):
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    values = _matrix(sample)
    middle = values.shape[1] // 2
    codes = broadcast(spark, [fit_codes(values[:, :middle]), fit_codes(values[:, middle:])])
    grid = (-(-usual["count"] // SHARD_ROWS), max(1, -(-anchors.count() // BLOCK_ANCHORS)))

    positives = _merged(_search(rows, anchors, codes, *grid), POSITIVES)
    # At most five for each anchor.
    listed = positives.groupBy("anchor_id").agg(F.collect_list(F.struct("found_id", "score")).alias("positives"))
    asked = store(anchors.join(listed, "anchor_id"), "anchors")
    return _merged(_search(rows, asked, codes, *grid), NEGATIVES).select(
        "anchor_id",
        "positive_id",
        F.col("rank").cast("int").alias("rank"),
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
