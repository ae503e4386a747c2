"""Tokenized corpora as Arrow files of equal-length sequences.

A file is an Arrow IPC file whose record batches have two fixed-size-list columns, ``ids``
and ``mask``.  Ids take 16 bits where the vocabulary allows it, else 32; the mask takes one bit.
Documents are packed one after another; only a file's last sequence is padded, where the
mask is false.  As all batches but the last hold the same number of
sequences, any sequence, or any document by its offset, is read in place from a mapped file.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from shopmart.llm.common import attempt_file, broadcast, open_folder, slices, store
from shopmart.session import new_work_dir

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 64
INDEX = "part int, file string, first long, n_tokens long, doc_id {doc_id}"


# Scripts whose characters were added to Unicode at different times; the pattern libraries may
# disagree there, so texts with such characters go to the tokenizer as a whole.
OTHER_SCRIPTS = r"\u0530-\u1dff\u2070-\u209f\u2c00-\U0010ffff"


@functools.cache
def _members(member: str) -> str:
    """What a class member such as ``\\p{L}`` stands for outside ``OTHER_SCRIPTS``, as ranges."""
    texts = "".join(c for c in map(chr, range(0x2C00)) if not re.match(f"[{OTHER_SCRIPTS}]", c))
    return "".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in regex.findall(f"{member}+", texts))


def plain_pattern(pattern: str) -> re.Pattern:
    """A split pattern for Python's own matcher, which is the faster one but knows no ``\\p``.

    Letters, numbers and spaces must stand inside classes, as in ``[^\\s\\p{L}]``.  Finds the
    same matches as the original in texts without ``OTHER_SCRIPTS``.
    """
    for member in (r"\p{L}", r"\p{N}", r"\s"):
        pattern = pattern.replace(member, _members(member))
    return re.compile(pattern)


class WordEncoder:
    """Encodes texts word by word, keeping the ids of words seen before.

    For tokenizers that split a normalized text by a pattern and then encode each match on
    its own (a ``Split`` followed by ``ByteLevel``): a text's ids are its matches' ids in a
    row.  The tokenizer's own model encodes every new word.
    """

    MOST_WORDS = 600_000
    OTHER = re.compile(f"[{OTHER_SCRIPTS}]")

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        self._words = plain_pattern(split["pattern"]["Regex"])
        self._special = [t["content"] for t in spec["added_tokens"]]
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # Ids as packed 32-bit integers, which take a quarter of the room of Python numbers.
        self._ids: dict[str, bytes] = {}

    def id_type(self, end_id: int) -> np.dtype:
        """The narrower of 16 and 32 bits that holds every id of the vocabulary and ``end_id``."""
        largest = max(end_id, *self._tokenizer.get_vocab(with_added_tokens=True).values())
        return np.dtype(np.uint16 if largest < 1 << 16 else np.uint32)

    def _normalize(self, text: str) -> str:
        if text.isascii():
            return text.lower()
        # Python lower-cases a final sigma by its place in the word, the tokenizer does not.
        if "\u03a3" in text:
            return self._tokenizer.normalizer.normalize_str(text)
        return unicodedata.normalize("NFC", text).lower()

    def encode(self, text: str, end_id: int) -> np.ndarray:
        if any(t in text for t in self._special) or (not text.isascii() and self.OTHER.search(text)):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            return np.array([*ids, end_id], dtype=np.uint32)
        words = self._words.findall(self._normalize(text))
        known = self._ids
        if len(known) > self.MOST_WORDS:
            known.clear()
        for word in set(words).difference(known):
            [(letters, _)] = self._bytes.pre_tokenize_str(word)
            known[word] = array("I", [t.id for t in self._tokenizer.model.tokenize(letters)]).tobytes()
        end = array("I", [end_id]).tobytes()
        return np.frombuffer(b"".join([*map(known.__getitem__, words), end]), dtype=np.uint32)


@functools.lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per Python worker process, so that later tasks start with its known words."""
    return WordEncoder(tokenizer_json)


class SequenceWriter:
    """Packs runs of ids into equal-length sequences and writes them batch by batch."""

    def __init__(self, system, path: str, length: int, id_type: np.dtype):
        self._length = length
        self._id_type = id_type
        ids = pa.list_(pa.from_numpy_dtype(id_type), length)
        self._kinds = pa.schema([("ids", ids), ("mask", pa.list_(pa.bool_(), length))])
        self._sink = system.open_output_stream(path)
        self._writer = pa.ipc.new_file(self._sink, self._kinds)
        self._waiting: list[np.ndarray] = []
        self._n_waiting = 0
        self.written = 0

    def append(self, ids: np.ndarray) -> None:
        self._waiting.append(ids.astype(self._id_type))
        self._n_waiting += len(ids)
        self.written += len(ids)
        size = self._length * SEQUENCES_PER_BATCH
        if self._n_waiting >= size:
            ready = np.concatenate(self._waiting)
            whole = len(ready) // size * size
            for start in range(0, whole, size):
                self._write(ready[start : start + size], size)
            self._waiting, self._n_waiting = [ready[whole:].copy()], len(ready) - whole

    def _write(self, ids: np.ndarray, size: int) -> None:
        padded = np.zeros(size, dtype=self._id_type)
        padded[: len(ids)] = ids
        mask = np.arange(size) < len(ids)
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self._length) for x in (padded, mask)]
        self._writer.write_batch(pa.record_batch(columns, schema=self._kinds))

    def close(self) -> None:
        if self._n_waiting:
            rest = np.concatenate(self._waiting)
            self._write(rest, -(-len(rest) // self._length) * self._length)
        self._writer.close()
        self._sink.close()


class SequenceFile:
    """Random access to the ids of one file; on local disks straight from the mapped file."""

    def __init__(self, folder: str, name: str):
        system, root = open_folder(folder)
        path = f"{root}/{name}"
        local = system.type_name == "local"
        self._source = pa.memory_map(path) if local else system.open_input_file(path)
        self._file = pa.ipc.open_file(self._source)
        self._length = self._file.schema.field("ids").type.list_size
        self._at, self._batch = -1, np.empty(0, dtype=np.uint32)

    def tokens(self, first: int, count: int) -> np.ndarray:
        """``count`` ids from offset ``first``, counted over the file's sequences in a row."""
        size = self._length * SEQUENCES_PER_BATCH
        found = []
        while count:
            if first // size != self._at:
                self._at = first // size
                self._batch = self._file.get_batch(self._at).column("ids").values.to_numpy()
            part = self._batch[first % size : first % size + count]
            found.append(part)
            first, count = first + len(part), count - len(part)
        return found[0] if len(found) == 1 else np.concatenate(found or [self._batch[:0]])

    def close(self) -> None:
        self._source.close()


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize ``docs`` in ascending ``doc_id`` order into Arrow files below ``folder``.

    Returns the index: one row per document with its part (parts rise with ``doc_id``), its
    file, the offset of its first id in that file and its number of ids.  ``end_id`` closes
    every document, so a null or empty text has one id.  Rows without an id come first; rows
    that repeat an id stay side by side, ordered by text.  Other columns are ignored, and an
    empty table gives an empty index.  Files that the index does not name were left by tasks
    that did not finish.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = broadcast(spark, file.read())
    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = encoder = name = None
        part = TaskContext.get().partitionId()
        for whole in batches:
            for batch in slices(whole, "text", 4 << 20):
                if writer is None:
                    system, path, name = attempt_file(folder, ".arrow")
                    encoder = worker_encoder(tokenizer.value)
                    writer = SequenceWriter(system, path, length, encoder.id_type(end_id))
                first, count = [], []
                for text in batch["text"]:
                    ids = encoder.encode(text.as_py(), end_id)
                    first.append(writer.written)
                    count.append(len(ids))
                    writer.append(ids)
                yield pa.record_batch(
                    {
                        "part": pa.array([part] * len(first), pa.int32()),
                        "file": pa.array([name] * len(first)),
                        "first": pa.array(first, pa.int64()),
                        "n_tokens": pa.array(count, pa.int64()),
                        "doc_id": batch["doc_id"],
                    }
                )
        if writer is not None:
            writer.close()

    return store(ordered.mapInArrow(write, INDEX.format(doc_id=kind)), "token-index")


def read_tokens(index: DataFrame, folder: str) -> DataFrame:
    """Read every document of an index back from its file.

    Returns ``doc_id``, ``start`` (number of ids of all documents before it), ``n_tokens``
    and ``ids_crc32``, the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    kind = index.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, name = None, None
        for batch in batches:
            sums, lengths = [], []
            places = zip(*(batch[c].to_pylist() for c in ("file", "first", "n_tokens")), strict=True)
            for of, first, count in places:
                if of != name:
                    if file is not None:
                        file.close()
                    file, name = SequenceFile(folder, of), of
                ids = file.tokens(first, count)
                sums.append(zlib.crc32(ids.astype("<u4", copy=False)))
                lengths.append(len(ids))
            yield pa.record_batch(
                {
                    "part": batch["part"],
                    "first": batch["first"],
                    "doc_id": batch["doc_id"],
                    "n_tokens": pa.array(lengths, pa.int64()),
                    "ids_crc32": pa.array(sums, pa.int64()),
                }
            )

    found = index.mapInArrow(read, f"part int, first long, doc_id {kind}, n_tokens long, ids_crc32 long")
    # One row per file.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        index.groupBy("part")
        .agg(F.sum("n_tokens").alias("ids"))
        .select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    )
    return found.join(starts, "part").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32"
    )


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files in a fresh shared folder and report what they hold."""
    folder = new_work_dir(docs.sparkSession, "tokens")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_tokens(write_tokens(docs, folder, vocabulary), folder)


def token_files(spark: SparkSession, source_root: str) -> DataFrame:
    """Token offsets, counts and checksums of all documents, read back from their files."""
    return tokenize_documents(spark.read.parquet(f"{source_root}/documents.parquet"))
