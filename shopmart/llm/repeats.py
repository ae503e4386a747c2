"""Remove passages that occur earlier in the corpus, wherever they stand in a text.

A passage is ``LENGTH`` bytes or more.  The corpus is too large for one suffix array, so it is
cut into many small ones: every string of ``LENGTH`` bytes has one anchor, the ``GRAM`` bytes in
it with the smallest hash, and equal strings have equal anchors.  Strings with the same anchor
bytes form an array of their own.

The neighbouring strings that share one anchor place make up a block.  Blocks with equal bytes
need no comparing: the first stays, the others go.  Blocks that differ but have the same
anchor bytes enter suffix arrays of both sides of the anchor; the bytes that neighbours share
there tell which strings occur again.  The work for a very common phrase grows with its
occurrences, not with their square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.llm.common import HashFilter, broadcast, slices, store
from shopmart.llm.hashing import RangeHasher, buffer_of, mix

LENGTH = 100
GRAM = 20
PIECE_BYTES = 1 << 20


class Blocks:
    """The blocks of all texts of a batch, as parallel arrays in text order."""

    def __init__(self, texts: pa.Array):
        self.data, bounds = buffer_of(texts)
        hasher = RangeHasher(self.data)
        grams = hasher.rolling(GRAM)
        # The hash leads and the place follows, so that the smallest value names its place.
        places = np.arange(len(grams), dtype=np.uint64)
        least = (grams >> np.uint64(32) << np.uint64(32)) | places
        span, wanted = 1, LENGTH - GRAM + 1
        while span < wanted and len(least):
            step = min(span, wanted - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        starts = np.arange(len(least))
        text = np.searchsorted(bounds, starts, side="right") - 1
        inside = starts + LENGTH <= bounds[text + 1]
        starts, text = starts[inside], text[inside]
        anchors = (least[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        self.count = np.diff(np.append(first, len(anchors)))
        self.begin = starts[first]
        self.end = self.begin + self.count + LENGTH - 1
        self.text = text[first]
        self.start = self.begin - bounds[self.text]
        self.before = anchors[first] - self.begin
        self.gram = grams[anchors[first]].view(np.int64)
        self.content = mix(hasher.hash(self.begin, self.end) + self.before.astype(np.uint64)).view(np.int64)


def place_hash(doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    return mix(mix(doc_id.view(np.uint64)) + start.astype(np.uint64)).view(np.int64)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id is not null and text is not null").select("doc_id", "text")


def repeated_grams(docs: DataFrame) -> HashFilter:
    """The anchor bytes that more than one block has."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", PIECE_BYTES):
                yield pa.record_batch({"gram": pa.array(Blocks(batch["text"]).gram)})

    grams = _texts(docs).mapInArrow(read, "gram long")
    return HashFilter.of(grams.groupBy("gram").count().where("count > 1").select("gram"), bits=27)


BLOCKS = "gram long, content long, doc_id long, start long, count long, before long"


def shared_blocks(docs: DataFrame, grams: HashFilter) -> DataFrame:
    """Blocks whose anchor bytes occur elsewhere too.

    Of equal blocks within one piece of a task, all but the first are known to go; they come
    with a null ``gram`` and need not meet the rest of their group.
    """
    shared = broadcast(docs.sparkSession, grams)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", PIECE_BYTES):
                blocks = Blocks(batch["text"])
                doc_id = batch["doc_id"].to_numpy()[blocks.text]
                chosen = np.flatnonzero(shared.value.contains(blocks.gram))
                order = chosen[np.lexsort((blocks.start[chosen], doc_id[chosen], blocks.content[chosen]))]
                again = blocks.content[order[1:]] == blocks.content[order[:-1]]
                known = np.concatenate(([False], again)) if len(order) else np.empty(0, bool)
                yield pa.record_batch(
                    {
                        "gram": pa.array(blocks.gram[order], mask=known),
                        "content": pa.array(blocks.content[order]),
                        "doc_id": pa.array(doc_id[order]),
                        "start": pa.array(blocks.start[order]),
                        "count": pa.array(blocks.count[order]),
                        "before": pa.array(blocks.before[order]),
                    }
                )

    return _texts(docs).mapInArrow(read, BLOCKS)


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that end where the sorted ``key`` changes, so that no group is cut."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if cut or (waiting and waiting[-1][key][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.Table.from_batches(waiting)


def compare_blocks(blocks: DataFrame) -> DataFrame:
    """Tell equal blocks apart from blocks that only share their anchor bytes.

    Adds ``gone``: true for blocks that repeat an earlier one; false for the first of its kind
    where others differ from it.  Blocks without any counterpart are left out.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "gram"):
            gram, content, doc_id, start = (table[c].to_numpy() for c in ("gram", "content", "doc_id", "start"))
            order = np.lexsort((start, doc_id, content, gram))
            new_gram = np.diff(gram[order], prepend=gram[order[0]] - 1) != 0
            new_kind = new_gram | (np.diff(content[order], prepend=content[order[0]] - 1) != 0)
            group = np.cumsum(new_gram) - 1
            kinds = np.bincount(group, weights=new_kind)[group]
            chosen = order[~new_kind | (kinds > 1)]
            gone = pa.array(~new_kind[~new_kind | (kinds > 1)])
            yield from table.take(chosen).append_column("gone", gone).to_batches(10_000)

    known = blocks.where("gram is null").withColumn("gone", F.lit(True))
    rest = blocks.where("gram is not null").repartition("gram").sortWithinPartitions("gram")
    return known.union(rest.mapInArrow(compare, f"{BLOCKS}, gone boolean"))


def block_texts(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """The bytes of the given blocks, from another pass over the texts."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"place": pa.array(place_hash(*(batch[c].to_numpy() for c in ("doc_id", "start"))))})

    wanted = blocks.select("doc_id", "start").mapInArrow(places, "place long")
    # 64 bits a block, so that few others pass; 128 MB at most.
    bits = min(max((64 * blocks.count()).bit_length(), 20), 30)
    shared = broadcast(docs.sparkSession, HashFilter.of(wanted, bits=bits))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", PIECE_BYTES):
                blocks = Blocks(batch["text"])
                doc_id = batch["doc_id"].to_numpy()[blocks.text]
                chosen = np.flatnonzero(shared.value.contains(place_hash(doc_id, blocks.start)))
                data = blocks.data.tobytes()
                ends = zip(blocks.begin[chosen].tolist(), blocks.end[chosen].tolist(), strict=True)
                yield pa.record_batch(
                    {
                        "gram": pa.array(blocks.gram[chosen]),
                        "doc_id": pa.array(doc_id[chosen]),
                        "start": pa.array(blocks.start[chosen]),
                        "before": pa.array(blocks.before[chosen]),
                        "bytes": pa.array([data[a:b] for a, b in ends], pa.binary()),
                    }
                )

    return _texts(docs).mapInArrow(read, "gram long, doc_id long, start long, before long, bytes binary")


def padded_rows(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int, step: int = 1) -> np.ndarray:
    """One row of ``width`` bytes per start, read forwards or (``step`` -1) backwards; zeros follow its ``sizes`` bytes."""
    rows = np.zeros((len(starts), width), dtype=np.uint8)
    for at in range(width):
        inside = np.flatnonzero(sizes > at)
        rows[inside, at] = data[starts[inside] + step * at]
    return rows


def suffix_order(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted order of equally long rows, and how many bytes each shares with the one before it."""
    order = np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel(), kind="stable")
    differ = rows[order[1:]] != rows[order[:-1]]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return order, np.concatenate(([0], shared))


def prefix_classes(order: np.ndarray, shared: np.ndarray, length: int) -> np.ndarray:
    """A number per row, equal for rows that have their first ``length`` bytes in common."""
    classes = np.empty(len(order), dtype=np.int64)
    classes[order] = np.cumsum(shared < length)
    return classes


def later_repeats(doc_id: np.ndarray, start: np.ndarray, before: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Repeats among blocks, each but its first occurrence: rows of document, start and end.

    ``before`` is the number of bytes ahead of a block's anchor.  Two suffix arrays are built, of
    what follows from the anchor on and of what precedes it, read backwards.  A string with ``left``
    bytes ahead of its anchor occurs again where both sides share enough bytes, so every ``left``
    takes one pass over whole numbers, however many blocks have the same anchor bytes.
    """
    corpus = np.lexsort((start, doc_id))
    doc_id, start, before = doc_id[corpus], start[corpus], before[corpus]
    data, bounds = buffer_of(texts)
    anchor = bounds[:-1][corpus] + before
    after = bounds[1:][corpus] - anchor
    most = LENGTH - GRAM
    following = suffix_order(padded_rows(data, anchor, after, LENGTH))
    preceding = suffix_order(padded_rows(data, anchor - 1, before, most, -1))
    # By block and by bytes ahead of the anchor, most first, which is the order of the text.
    gone = np.zeros((len(start), most + 3), dtype=np.int8)
    for left in range(most + 1):
        whole = np.flatnonzero((before >= left) & (after >= LENGTH - left))
        sides = prefix_classes(*following, LENGTH - left)[whole] * (len(start) + 1)
        sides += prefix_classes(*preceding, left)[whole]
        order = np.argsort(sides, kind="stable")
        again = sides[order[1:]] == sides[order[:-1]]
        gone[whole[order[1:][again]], most - left + 1] = 1
    edges = np.diff(gone, axis=1)
    block, first = np.nonzero(edges == 1)
    last = np.nonzero(edges == -1)[1] - 1
    origin = start[block] + before[block] - most
    return np.stack((doc_id[block], origin + first, origin + last + LENGTH), axis=1)


def differing_repeats(texts: DataFrame) -> DataFrame:
    """Spans of repeats among blocks that share anchor bytes but differ around them."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "gram"):
            doc_id, start, before = (table[c].to_numpy() for c in ("doc_id", "start", "before"))
            columns = later_repeats(doc_id, start, before, table["bytes"].combine_chunks()).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "start", "end"])

    by_gram = texts.repartition("gram").sortWithinPartitions("gram")
    return by_gram.mapInArrow(scan, "doc_id long, start long, end long")


def find_repeats(docs: DataFrame) -> DataFrame:
    """Spans of ``docs`` (``doc_id`` bigint, ``text``) whose every ``LENGTH`` bytes occur earlier.

    Texts are UTF-8 bytes.  Earlier means in a document with a smaller id, or further ahead in
    the same one; matches never cross documents.  Returns ``doc_id``, ``start`` and ``end``; the
    spans of a document may overlap.  Rows that repeat an id and its text are one document, and
    an id should not name different texts.  Null and short texts and rows without an id have no
    spans.  Other columns are ignored, and an empty table gives an empty result.
    """
    blocks = store(compare_blocks(shared_blocks(docs, repeated_grams(docs))), "repeated-blocks")
    equal = blocks.where("gone").select("doc_id", "start", (F.col("start") + F.col("count") + LENGTH - 1).alias("end"))
    return equal.union(differing_repeats(block_texts(docs, blocks.where("not gone"))))


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Cut all repeats out of every row of ``docs``.

    Returns ``doc_id``, ``kept`` (the bytes left, which may end within a character), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (runs removed).  A null text counts as empty.
    """
    spans = find_repeats(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 4 * PIECE_BYTES):
                kept, counts = [], []
                texts = batch["text"].cast(pa.binary())
                for text, spans in zip(texts, batch["spans"], strict=True):
                    text, at, left, runs = text.as_py() or b"", 0, [], 0
                    for span in sorted((s["start"], s["end"]) for s in spans.as_py() or []):
                        if span[0] > at or not runs:
                            left.append(text[at : span[0]])
                            runs += 1
                        at = max(at, span[1])
                    left.append(text[at:])
                    kept.append(b"".join(left))
                    counts.append((len(text), len(text) - len(kept[-1]), runs))
                n_bytes, n_removed, n_spans = np.array(counts, dtype=np.int64).reshape(-1, 3).T
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "kept": pa.array(kept, pa.binary()),
                        "n_bytes": pa.array(n_bytes),
                        "n_removed": pa.array(n_removed),
                        "n_spans": pa.array(n_spans),
                    }
                )

    schema = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(cut, schema)


def repeated_passages(spark: SparkSession, source_root: str) -> DataFrame:
    """What is left of every document without the passages that occur earlier."""
    cut = cut_repeats(spark.read.parquet(f"{source_root}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
