"""Language identification by prediction by partial matching (PPM).

For every language a context tree of byte classes is counted on a bounded sample of labelled
texts and then frozen.  A text is scored by its exact code length under each tree: the
longest known context predicts the next symbol, and an escape probability is paid for every
longer context that has not seen it.  The language with the shortest code wins.

Bytes are folded to ``SYMBOLS`` classes: the commonest ones of the sample keep a class of
their own, ASCII case is dropped and all others share one.  That bounds a tree's size, so
frozen code lengths fit in one table that a whole batch of texts looks up at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopmart.llm.common import broadcast, slices
from shopmart.llm.hashing import buffer_of

SYMBOLS = 40
ORDER = 3
UNKNOWN = "und"
ADDED = StructType().add("lang_pred", "string").add("score", "double").add("bits_per_byte", "double")


class ContextTrees:
    """Frozen context trees of several languages."""

    def __init__(self, classes: np.ndarray, grams: list[np.ndarray], counts: list[np.ndarray]):
        self._classes, self._grams, self._counts = classes, grams, counts
        self._costs: np.ndarray | None = None

    @classmethod
    def fit(cls, texts_by_language: list[list[bytes]]) -> ContextTrees:
        seen = np.zeros(256, dtype=np.int64)
        for texts in texts_by_language:
            seen += np.bincount(np.frombuffer(b"\n".join(texts).lower(), dtype=np.uint8), minlength=256)
        classes = np.full(256, SYMBOLS - 1, dtype=np.uint8)
        commonest = [b for b in np.argsort(-seen, kind="stable")[: SYMBOLS - 1] if seen[b]]
        classes[commonest] = np.arange(len(commonest))
        upper = np.arange(ord("A"), ord("Z") + 1)
        classes[upper] = classes[upper + 32]
        trees = cls(classes, [], [])
        for texts in texts_by_language:
            places = [trees._places(np.frombuffer(b"\n" + t, dtype=np.uint8)) for t in texts]
            grams, counts = np.unique(np.concatenate(places or [np.empty(0, np.int32)]), return_counts=True)
            trees._grams.append(grams)
            trees._counts.append(counts)
        return trees

    def _places(self, data: np.ndarray) -> np.ndarray:
        """For every byte, the number of the context and symbol that end at it."""
        codes = self._classes[data].astype(np.int32)
        place = codes.copy()
        for back in range(1, ORDER + 1):
            place[back:] += codes[:-back] * SYMBOLS**back
        return place

    def _tree_costs(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Bits to code each symbol after each context, escapes included."""
        full = np.zeros(SYMBOLS ** (ORDER + 1), dtype=np.float32)
        full[grams] = counts
        chance = np.full(SYMBOLS, 1 / SYMBOLS, dtype=np.float32)
        for order in range(ORDER + 1):
            count = full.reshape(-1, SYMBOLS**order, SYMBOLS).sum(axis=0)
            total = count.sum(axis=1, keepdims=True)
            kinds = (count > 0).sum(axis=1, keepdims=True, dtype=np.float32)
            whole = np.maximum(total + kinds, 1)
            # An unseen context passes the symbol on to the shorter one for free.
            escape = np.where(total > 0, kinds / whole, np.float32(1))
            shorter = np.broadcast_to(chance.reshape(1, -1, SYMBOLS), (SYMBOLS if order else 1, *chance.reshape(-1, SYMBOLS).shape))
            chance = np.where(count > 0, count / whole, escape * shorter.reshape(count.shape))
        return -np.log2(chance).ravel().astype(np.float32)

    def code_lengths(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bits of every text under every tree; texts lie in ``data`` between ``bounds``."""
        if self._costs is None:
            trees = zip(self._grams, self._counts, strict=True)
            self._costs = np.stack([self._tree_costs(g, c) for g, c in trees], axis=1)
        sums = np.zeros((len(bounds) - 1, self._costs.shape[1]))
        filled = np.flatnonzero(np.diff(bounds))
        if len(filled):
            costs = self._costs[self._places(data)]
            sums[filled] = np.add.reduceat(costs, bounds[filled], axis=0, dtype=np.float64)
        return sums


def fit_languages(
    labelled: DataFrame, texts_per_language: int = 300, most_chars: int = 100_000
) -> tuple[list[str], ContextTrees]:
    """Fit context trees on up to ``texts_per_language`` whole texts of every language.

    The sample holds the texts with the smallest hashes of id and text, so reruns agree.
    Only texts of up to ``most_chars`` characters enter it.  Rows without text or ``lang``
    teach nothing, and repeated rows count once.  The sample is chosen by hashes alone; only
    the chosen texts are moved.
    """
    texts_of = (
        labelled.where("lang is not null")
        .where(F.length("text").between(1, most_chars))
        .select("lang", "text", F.xxhash64("doc_id", "text").alias("key"))
    )
    order = Window.partitionBy("lang").orderBy("key")
    chosen = (
        texts_of.select("lang", "key").distinct()
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= texts_per_language)
        .drop("rank")
    )
    # At most texts_per_language short rows for each language.
    sample = (
        texts_of.join(F.broadcast(chosen), ["lang", "key"])
        .dropDuplicates(["lang", "key"])
        .select("lang", F.encode("text", "utf-8").alias("text"))
    )
    texts: dict[str, list[bytes]] = {}
    for row in sample.toLocalIterator():
        texts.setdefault(row["lang"], []).append(bytes(row["text"]))
    languages = sorted(texts)
    return languages, ContextTrees.fit([sorted(texts[name]) for name in languages])


def identify(docs: DataFrame, languages: list[str], trees: ContextTrees) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to every row of ``docs``.

    ``score`` is the chance of the chosen language, from 0 to 1.  A null text, one without a
    letter, and every text if no language was learned get ``und``, score 0 and no bits.
    Other columns pass through; ones named like an added column are replaced.
    """
    added = ADDED.names
    docs = docs.drop(*added)
    names = docs.columns
    shared = broadcast(docs.sparkSession, trees)
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(languages))
    own = docs.withColumn("__letters", letters)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 2 << 20):
                data, bounds = buffer_of(batch["text"])
                known = batch["__letters"].to_numpy(zero_copy_only=False)
                best, chance, rate = [None] * len(batch), np.zeros(len(batch)), np.full(len(batch), np.nan)
                if known.any():
                    bits = shared.value.code_lengths(data, bounds)
                    winner = bits.argmin(axis=1)
                    least = bits.min(axis=1)
                    odds = np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
                    chance = np.where(known, 1 / odds, 0)
                    rate = np.where(known, least / np.maximum(np.diff(bounds), 1), np.nan)
                    best = [languages[k] if ok else None for k, ok in zip(winner, known, strict=True)]
                columns = [batch[c] for c in names]
                columns += [pa.array([b or UNKNOWN for b in best]), pa.array(chance), pa.array(rate, mask=~known)]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, *added])

    schema = StructType([*docs.schema, *ADDED])
    return own.mapInArrow(score, schema)


def is_held_out(docs: DataFrame) -> DataFrame:
    """Mark the quarter of the documents that no model learns from."""
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    return docs.withColumn("held_out", F.coalesce(part == 2, F.lit(False)))


def with_language(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents that are not held out and predict for all."""
    parts = is_held_out(docs)
    languages, trees = fit_languages(parts.where("not held_out"))
    return identify(parts, languages, trees)


def predicted_languages(spark: SparkSession, source_root: str) -> DataFrame:
    """The predicted language of every document, held-out ones marked."""
    docs = spark.read.parquet(f"{source_root}/documents.parquet").select("doc_id", "text", "lang")
    return with_language(docs).select("doc_id", "held_out", "lang_pred", "score", "bits_per_byte")
