"""Byte-level BPE encoding and decoding from a file of ranks.

A text is split by a pattern, and the bytes of every match are merged on their own: always the
neighbouring pair with the lowest rank, the leftmost of equals, until no pair has a rank.  The
pairs' ranks are the leaves of a segment tree whose nodes hold the leftmost minimum below them,
so finding the next merge takes one look at the root and a merge updates three leaves.  The
work on a match of n bytes grows as n log n, whatever the match holds.
"""

from __future__ import annotations

import base64
import functools
import os
import struct
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.llm.common import broadcast, slices
from shopmart.llm.token_output import OTHER_SCRIPTS, plain_pattern

# The split pattern that belongs to the rank files.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+"
    r"|[\s]+(?![^\s])|[\s]+"
)
# Above every rank.
NO_PAIR = 1 << 32
ID_BYTES = 4


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token to rank, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ranks of the tokens into which ``piece`` merges.

    ``end[i]`` is where the token that starts at byte i ends, ``before[i]`` where the token in
    front of it starts.  Leaf i of the tree holds the rank of that token joined with the next
    one, together with i, so that the least value names the leftmost of the lowest pairs.
    """
    n, rank_of = len(piece), ranks.get
    width = 1 << max(n - 1, 1).bit_length()
    none = NO_PAIR * width
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    tree = [none] * (2 * width)
    for i in range(n - 1):
        tree[width + i] = rank_of(piece[i : i + 2], NO_PAIR) * width + i
    for node in range((width + n - 1) // 2, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b
    while (least := tree[1]) < none:
        left = least % width
        right = end[left]
        stop = end[left] = end[right]
        changed = [(right, none)]
        if stop < n:
            before[stop] = left
            changed.append((left, rank_of(piece[left : end[stop]], NO_PAIR) * width + left))
        else:
            changed.append((left, none))
        if left:
            start = before[left]
            changed.append((start, rank_of(piece[start:stop], NO_PAIR) * width + start))
        for leaf, value in changed:
            node = width + leaf
            while tree[node] != value:
                tree[node] = value
                if node == 1:
                    break
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
    tokens, at = [], 0
    while at < n:
        tokens.append(ranks[piece[at : end[at]]])
        at = end[at]
    return tokens


class ByteEncoder:
    """Encodes texts to packed ids and back, keeping the ids of matches seen before.

    ``MOST_KNOWN`` bounds the memory of what is kept (some 250 bytes each), not the results.
    """

    MOST_KNOWN = 500_000
    OTHER = regex.compile(f"[{OTHER_SCRIPTS}]")

    def __init__(self, rank_file: bytes):
        self._ranks = read_ranks(rank_file)
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._known: dict[str, bytes] = {}
        self._fast, self._full = plain_pattern(SPLIT), regex.compile(SPLIT)

    def _pack(self, piece: bytes) -> bytes:
        whole = self._ranks.get(piece)
        ids = merge_bytes(piece, self._ranks) if whole is None else [whole]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers in a row."""
        plain = text.isascii() or not self.OTHER.search(text)
        pieces = (self._fast if plain else self._full).findall(text)
        known = self._known
        if len(known) > self.MOST_KNOWN:
            known.clear()
        for piece in set(pieces).difference(known):
            known[piece] = self._pack(piece.encode())
        return b"".join(map(known.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self._tokens.__getitem__, memoryview(ids).cast("I")))


@functools.lru_cache(maxsize=1)
def _worker_encoder(rank_file: bytes) -> ByteEncoder:
    """One encoder per Python worker process, so that later tasks start with its known matches."""
    return ByteEncoder(rank_file)


def _with_column(frame: DataFrame, rank_file: str, source: str, made: str, convert, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``made``, which is what the workers' encoder makes of ``source``."""
    with open(rank_file, "rb") as file:
        ranks = broadcast(frame.sparkSession, file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(ranks.value)
        for whole in batches:
            for batch in slices(whole, source, 4 << 20):
                values = pa.array([convert(encoder, v.as_py()) for v in batch[source]], pa.binary())
                yield pa.record_batch([*(batch[c] for c in keep), values], names=[*keep, made])

    kinds = ", ".join(f"{c} {frame.schema[c].dataType.simpleString()}" for c in keep)
    return frame.mapInArrow(run, f"{kinds}, {made} binary")


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """The token ids of every row's whole text: ``doc_id`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers in a row (``numpy.frombuffer(ids, "<u4")``).
    Null and empty texts have no ids.  Repeated rows and null ids of documents stay, one row for
    one row; other columns are ignored, and an empty table gives an empty one.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return _with_column(texts, rank_file, "text", "ids", ByteEncoder.encode, ["doc_id"])


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``: the bytes that every row's ids stand for."""
    ids = encoded.select("doc_id", "ids")
    return _with_column(ids, rank_file, "ids", "decoded", ByteEncoder.decode, ["doc_id", "ids"])


def byte_bpe_round_trip(spark: SparkSession, source_root: str) -> DataFrame:
    """Encode and decode all documents; number of ids, checksums of ids and of decoded bytes."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{source_root}/documents.parquet")
    return decode_documents(encode_documents(docs, rank_file), rank_file).select(
        "doc_id",
        (F.octet_length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
