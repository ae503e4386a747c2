"""Helpers shared by the corpus operators: shared-folder files, batches and hash filters."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.session import new_work_dir

# Bits in one row of Spark's bitmap aggregates.
BITMAP_ROW_BITS = 32768


def store(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a fresh folder of the shared work root and read it back.

    Cuts the lineage: later stages, and retries after a lost executor, start from the files.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def attempt_file(folder: str, suffix: str) -> tuple[fs.FileSystem, str, str]:
    """A file name of its own for one attempt of one task: file system, path and name.

    A retried or speculative task never touches the file of another attempt.  Only names
    that a finished task returned count as written.
    """
    system, root = open_folder(folder)
    name = f"part-{uuid.uuid4().hex}{suffix}"
    return system, f"{root}/{name}", name


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system behind a folder's path or address, and the path on it."""
    if "://" in folder or folder.startswith("file:"):
        if folder.startswith("file:"):
            folder = "file:///" + folder.removeprefix("file:").lstrip("/")
        system, root = fs.FileSystem.from_uri(folder)
    else:
        system, root = fs.LocalFileSystem(), folder
    system.create_dir(root, recursive=True)
    return system, root


def slices(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds at most ``most_bytes`` of ``column``.

    A single longer value makes a piece of its own; no value is cut.
    """
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < len(sizes):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
        yield batch.slice(first, last - first)
        first = last


class HashFilter:
    """A set of 64-bit hashes as a bit array of fixed size.

    ``contains`` is never wrong for a member; other hashes pass now and then, so callers
    use it only to leave out work that the exact step behind it would drop anyway.  The
    size is set by ``bits`` alone and does not grow with the data.
    """

    def __init__(self, words: np.ndarray, bits: int):
        self.words, self.bits = words, bits

    @classmethod
    def of(cls, hashes: DataFrame, bits: int = 26) -> HashFilter:
        """Build from a frame with one ``bigint`` column; Spark merges the bits."""
        column = F.col(hashes.columns[0])
        slot = F.shiftrightunsigned(column, 64 - bits)
        rows = (
            hashes.where(column.isNotNull())
            .select(slot.alias("slot"))
            .groupBy(F.expr("bitmap_bucket_number(slot)").alias("bucket"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bitmap"))
        )
        words = np.zeros((1 << bits) // 8 + BITMAP_ROW_BITS // 8, dtype=np.uint8)
        # At most 2**bits / 32768 + 1 rows of 4 KB each.
        for row in rows.toLocalIterator():
            # Spark numbers buckets from 1, with slot 0 alone in bucket 0.
            start = row["bucket"] * (BITMAP_ROW_BITS // 8)
            part = np.frombuffer(bytes(row["bitmap"]), dtype=np.uint8)
            words[start : start + len(part)] |= part
        return cls(words, bits)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        slot = (hashes.view(np.uint64) >> np.uint64(64 - self.bits)).astype(np.int64)
        # bucket = 1 + (slot - 1) // 32768 and position = (slot - 1) % 32768, for slot > 0
        place = slot - 1 + BITMAP_ROW_BITS
        place[slot == 0] = 0
        return (self.words[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def broadcast(spark: SparkSession, value):
    """Send a value of bounded size to the executors."""
    return spark.sparkContext.broadcast(value)
