"""Find benchmark passages in training documents with suffix arrays, and remove them.

The training texts are indexed shard by shard: a task turns its documents into word numbers,
sorts the suffixes that could hold a benchmark passage, and searches every benchmark suffix
in that order by bisection.  From the places found, matches grow as far as any item goes, by
bisection in the suffix array of the benchmark, which also tells their place in the item.
Documents are read once and never shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from shopmart.llm.common import broadcast, slices, store

# Lower-case letters, digits and everything beyond ASCII; applied to lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WINDOW = 10
MATCH = StructType().add("start", "long").add("end", "long").add("item", "string").add("item_start", "long")
ADDED = (
    StructType()
    .add("n_words", "long")
    .add("n_hit", "long")
    .add("matches", ArrayType(MATCH))
    .add("items", ArrayType(StringType()))
)
_MATCHES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("item", pa.string()), ("item_start", pa.int64())]))


class BenchmarkSuffixes:
    """The suffix array of one block of benchmark items.

    A passage is ``window`` words of an item, or the whole item if it has fewer.  ``text``
    holds the items' word numbers, each item followed by a number that no word has.
    """

    def __init__(self, items: list[tuple[str | None, bytes]], window: int = WINDOW):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.names = ["" if item_id is None else item_id for item_id, _ in items]
        words = [[self.numbers.setdefault(w, len(self.numbers) + 1) for w in WORD.findall(text.lower())] for _, text in items]
        sizes = np.array([len(x) for x in words], dtype=np.int64)
        stop = len(self.numbers) + 1
        text = np.array([number for item in words for number in (*item, stop)], dtype=np.int64)
        self.firsts = np.cumsum(sizes + 1) - sizes - 1
        item_of = np.repeat(np.arange(len(items)), sizes + 1)
        left = np.repeat(self.firsts + sizes, sizes + 1) - np.arange(len(text))
        self._passages = []
        for length in np.unique(np.minimum(sizes[sizes > 0], window)).tolist():
            places = np.flatnonzero(left >= window) if length == window else self.firsts[sizes == length]
            keys, number = np.unique(_keys(np.lib.stride_tricks.sliding_window_view(text, length)[places]), return_inverse=True)
            owners = np.unique(np.stack([number, item_of[places]]), axis=1)
            self._passages.append((length, keys, np.searchsorted(owners[0], np.arange(len(keys) + 1)), owners[1]))
        order = _suffix_order(text, int(sizes.max(initial=0)))
        self._suffixes = order[left[order] >= window]
        self._text = text.astype(">u4").tobytes()

    def search(self, shard: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Passages in a shard's words: their places, and the items that hold each.

        Yields the passages' length, their places and the items' numbers, once for every
        different passage found.  Word 0 stands for words that no item has and for the ends
        of documents.
        """
        # Only suffixes that begin with enough known words enter the array.
        unknown = np.flatnonzero(np.concatenate((shard, [0])) == 0)
        run = unknown[np.searchsorted(unknown, np.arange(len(shard)))] - np.arange(len(shard))
        for length, wanted, bounds, owners in self._passages:
            places = np.flatnonzero(run >= length)
            if not len(places):
                continue
            keys = _keys(np.lib.stride_tricks.sliding_window_view(shard, length)[places])
            order = np.argsort(keys, kind="stable")
            suffixes, places = keys[order], places[order]
            first = np.searchsorted(suffixes, wanted, side="left")
            last = np.searchsorted(suffixes, wanted, side="right")
            for found in np.flatnonzero(last > first):
                yield length, places[first[found] : last[found]], owners[bounds[found] : bounds[found + 1]]

    def _place(self, words: bytes) -> int | None:
        """Where the benchmark has these words, by bisection in its suffix array."""
        size = len(words)
        at = bisect_left(self._suffixes, words, key=lambda s: self._text[4 * s : 4 * s + size])
        if at == len(self._suffixes):
            return None
        place = int(self._suffixes[at])
        return place if self._text[4 * place : 4 * place + size] == words else None

    def longest(self, shard: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, int, str, int]]:
        """All longest matches around the sorted ``places`` of passages of ``window`` words.

        Yields start, end, item and the start in the item of every run of words that an item
        has, unless a longer such run contains it.
        """
        data = shard.astype(">u4").tobytes()

        def place(start: int, end: int) -> int | None:
            return self._place(data[4 * start : 4 * end]) if end <= len(shard) else None

        start = end = -1
        for known in places.tolist():
            if known + self.window <= end:
                continue
            end = known + self.window
            # The further left a run starts, the rarer it is.
            earlier = range(start + 1, known)
            start = start + 1 + bisect_left(earlier, True, key=lambda s: place(s, end) is not None)
            step = 1
            while place(start, end + step) is not None:
                end, step = end + step, 2 * step
            while step > 1:
                step //= 2
                if place(start, end + step) is not None:
                    end += step
            found = place(start, end)
            item = int(np.searchsorted(self.firsts, found, side="right")) - 1
            yield start, end, self.names[item], found - int(self.firsts[item])


def _suffix_order(text: np.ndarray, longest: int) -> np.ndarray:
    """All suffixes in order of their first ``longest`` words or more, by prefix doubling."""
    rank, length = text, 1
    while length < longest:
        following = np.concatenate((rank[length:], np.zeros(min(length, len(rank)), dtype=np.int64)))
        _, rank = np.unique(rank * (len(text) + 2) + following, return_inverse=True)
        rank, length = rank + 1, 2 * length
    return np.argsort(rank, kind="stable")


def _keys(suffixes: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    rows = np.ascontiguousarray(suffixes, dtype=">u4")
    return rows.view(f"S{4 * rows.shape[1]}").ravel() if len(rows) else np.empty(0, "S4")


def _item_blocks(benchmark: DataFrame, most_bytes: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The items in blocks of bounded size, so that no broadcast grows with the benchmark."""
    rows = benchmark.select(F.col("item_id").cast("string"), F.encode("text", "utf-8").alias("text"))
    block, size = [], 0
    for row in rows.where("text is not null").toLocalIterator():
        if block and size + len(row["text"]) > most_bytes:
            yield block
            block, size = [], 0
        block.append((row["item_id"], bytes(row["text"])))
        size += len(row["text"])
    if block:
        yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = 8 << 20) -> DataFrame:
    """Mark the benchmark passages in every row of ``docs``.

    A passage is ``window`` consecutive words of an item (``item_id``, ``text``), or the
    whole item if it has fewer.  Added are

    * ``n_words`` and ``n_hit``: the row's words, and those inside passages;
    * ``matches``: the longest verbatim matches, none inside another: first word, word behind
      the last, an item that has it, and its first word there (several items may have it);
    * ``items``: sorted ids of all items with a passage in the row, ``''`` for one without id.

    ``text`` and all other columns pass through; ones named like an added column are replaced.
    Null and empty texts have no words and no matches; an empty benchmark matches nothing.
    Repeated rows each get their own answer.
    """
    docs = docs.drop(*ADDED.names)
    names, schema = docs.columns, StructType([*docs.schema, *ADDED])
    nothing = {c.name: F.array() if isinstance(c.dataType, ArrayType) else F.lit(0) for c in ADDED}
    found = docs.withColumns({name: value.cast(ADDED[name].dataType) for name, value in nothing.items()})
    blocks = _item_blocks(benchmark, block_bytes)
    block = next(blocks, [])
    while True:
        following = next(blocks, None)
        found = _search_block(found, names, schema, BenchmarkSuffixes(block, window))
        if following is None:
            return found
        # One block's index at a time is in the executors' memory.
        found, block = store(found, "passages"), following


def _search_block(found: DataFrame, columns_kept: list[str], schema: StructType, suffixes: BenchmarkSuffixes) -> DataFrame:
    shared = broadcast(found.sparkSession, suffixes)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = shared.value
        for whole in batches:
            for batch in slices(whole, "text", 8 << 20):
                words, bounds = [], [0]
                for text in batch["text"].cast(pa.binary()):
                    words.extend(benchmark.numbers.get(w, 0) for w in WORD.findall((text.as_py() or b"").lower()))
                    words.append(0)
                    bounds.append(len(words))
                shard = np.array(words, dtype=np.int64)
                matches = [[tuple(m.values()) for m in x] for x in batch["matches"].to_pylist()]
                items = [set(x) for x in batch["items"].to_pylist()]
                full = [np.empty(0, dtype=np.int64)]
                new = []
                for length, places, owners in benchmark.search(shard):
                    names = [benchmark.names[i] for i in owners]
                    for doc in np.unique(np.searchsorted(bounds, places, side="right") - 1).tolist():
                        items[doc].update(names)
                    if length == benchmark.window:
                        full.append(places)
                    else:
                        new.extend((start, start + length, min(names), 0) for start in places.tolist())
                new.extend(benchmark.longest(shard, np.sort(np.concatenate(full))))
                for start, end, *place in new:
                    doc = int(np.searchsorted(bounds, start, side="right")) - 1
                    matches[doc].append((start - bounds[doc], end - bounds[doc], *place))
                matches = [_outermost(x) for x in matches]
                columns = [
                    *(batch[c] for c in columns_kept),
                    pa.array(np.diff(bounds) - 1, pa.int64()),
                    pa.array([_covered(x) for x in matches], pa.int64()),
                    pa.array([[dict(zip(MATCH.names, m, strict=True)) for m in x] for x in matches], _MATCHES),
                    pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return found.mapInArrow(search, schema)


def _outermost(matches: list[tuple]) -> list[tuple]:
    """The matches that lie in no other one, in order; of equal ones the first item's."""
    kept: list[tuple] = []
    for match in sorted(matches, key=lambda m: (m[0], -m[1], m[2:])):
        if not kept or match[1] > kept[-1][1]:
            kept.append(match)
    return kept


def _covered(matches: list[tuple]) -> int:
    """The words inside matches that are in order, each counted once."""
    covered = done = 0
    for start, end, *_ in matches:
        covered += end - max(start, done)
        done = end
    return covered


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, columns unchanged."""
    found = find_passages(docs, benchmark)
    return found.where(F.size("matches") == 0).select(docs.columns)


def benchmark_overlap(spark: SparkSession, source_root: str) -> DataFrame:
    """For every document, its words inside benchmark passages and the items they are from."""
    docs = spark.read.parquet(f"{source_root}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{source_root}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
