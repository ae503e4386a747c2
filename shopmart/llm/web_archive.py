"""Web archives (WARC) with one globally ordered index of all captures.

Every task writes its pages as one archive file, records in index order, so that each file
yields a sorted run of index entries.  The runs are then merged: a range of the index is one
task, which plays the runs' entries against each other in a loser tree.  The result is the
capture history of every page address, by time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.llm.common import attempt_file, open_folder, slices, store
from shopmart.session import new_work_dir

PLACES = "run string, offset long, length long"
CAPTURES = (
    "url_key string, captured_at string, page_id long, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, run string, offset long, length long"
)
START = datetime(2026, 1, 1, tzinfo=UTC)
ORDER = ("url_key", "captured_at", "page_id")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """An address in sort order: host parts reversed, then path and query.

    Scheme, port, user, fragment, letter case and a leading ``www`` are left out, so that
    variants of one address share a history.  An address that cannot be split keeps its text.
    """
    try:
        parts = urlsplit((url or "").strip().lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return (url or "").lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}"


def make_record(page: dict) -> bytes:
    """One gzip member that holds the WARC record of a page.

    A response holds HTTP headers and payload, a revisit only the headers.
    """
    payload = (page["html"] or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = page["response_id"] is not None and page["response_id"] != page["page_id"]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Target-URI": quote(page["url"] or "", safe="/:?#[]@!$&'()*+,;=%~"),
        "WARC-Date": page["captured_at"] or "",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{page['response_id']}>"}
    else:
        block += payload
    fields["Content-Length"] = str(len(block))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def _headers(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:] if ": " in line)


def _page_number(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_record(member: bytes) -> dict:
    """The index entry of a stored record; digest and size are taken from a response's payload."""
    head, rest = gzip.decompress(member).split(b"\r\n\r\n", 1)
    fields = _headers(head)
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    entry = {
        "url_key": url_key(fields["WARC-Target-URI"]),
        "captured_at": fields["WARC-Date"],
        "page_id": _page_number(fields["WARC-Record-ID"]),
        "record_type": fields["WARC-Type"],
        "refers_to": None,
        "payload_bytes": len(payload),
        "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
    }
    if entry["record_type"] == "revisit":
        entry["refers_to"] = _page_number(fields["WARC-Refers-To"])
        entry["payload_bytes"] = int(_headers(http)["Content-Length"])
        entry["payload_digest"] = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return entry


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write every row of ``pages`` as a WARC record below ``folder``.

    Needs ``page_id``, ``url``, ``html`` and ``captured_at`` (text such as
    2026-01-31T00:00:00Z); other columns are ignored.  Of rows with equal payloads of at least
    ``least_bytes`` bytes, the one with the largest ``page_id`` is stored as a response and the
    others as revisits of it.  A null page is an empty payload.  Rows without an id revisit a
    row that has one; rows that repeat the largest id are all responses.

    Returns where each record lies: ``run`` (the file), ``offset`` and ``length``.  Files that
    no row names were left by tasks that did not finish.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", "captured_at", F.sha1(html.cast("binary")).alias("digest"))
    responses = (
        pages.where(F.octet_length(html) >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    key = F.udf(url_key, "string", useArrow=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sink, offset = None, 0
        for whole in batches:
            for batch in slices(whole, "html", 8 << 20):
                if sink is None:
                    system, path, name = attempt_file(folder, ".warc.gz")
                    sink = system.open_output_stream(path, compression=None)
                places = []
                for page in batch.to_pylist():
                    record = make_record(page)
                    sink.write(record)
                    places.append({"run": name, "offset": offset, "length": len(record)})
                    offset += len(record)
                yield pa.RecordBatch.from_pylist(places)
        if sink is not None:
            sink.close()

    ordered = (
        pages.join(responses, "digest", "left")
        .withColumn("url_key", key("url"))
        .sortWithinPartitions(*ORDER)
        .drop("url_key", "digest")
    )
    return store(ordered.mapInArrow(write, PLACES), "archive-places")


def read_archives(places: DataFrame, folder: str) -> DataFrame:
    """Read the records at ``places`` back as index entries, each file's in its order."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        source = name = None
        for batch in batches:
            for part in range(0, len(batch), 500):
                entries = []
                for place in batch.slice(part, 500).to_pylist():
                    if place["run"] != name:
                        if source is not None:
                            source.close()
                        name = place["run"]
                        source = system.open_input_file(f"{root}/{name}")
                    source.seek(place["offset"])
                    entries.append(read_record(source.read(place["length"])) | place)
                yield pa.RecordBatch.from_pylist(entries, schema=_CAPTURE_KINDS)

    return places.mapInArrow(read, CAPTURES)


_CAPTURE_KINDS = pa.schema(
    [(name, pa.int64() if kind == "long" else pa.string()) for name, kind in (c.split() for c in CAPTURES.split(", "))]
)


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, the winner moves on.

    A winner's successor only replays the matches on its own path, one comparison a level.
    """

    def __init__(self, runs: list[list[tuple]]):
        self._runs = runs
        self._at = [0] * len(runs)
        self._losers = [-1] * len(runs)
        for run in range(len(runs)):
            self._play(run, setting_up=True)

    def _before(self, a: int, b: int) -> bool:
        if self._at[b] >= len(self._runs[b]):
            return True
        if self._at[a] >= len(self._runs[a]):
            return False
        return (self._runs[a][self._at[a]], a) < (self._runs[b][self._at[b]], b)

    def _play(self, run: int, setting_up: bool = False) -> None:
        node = (run + len(self._runs)) // 2
        while node:
            other = self._losers[node]
            if other < 0 and setting_up:
                self._losers[node] = run
                return
            if self._before(other, run):
                self._losers[node], run = run, other
            node //= 2
        self._losers[0] = run

    def __iter__(self) -> Iterator[tuple]:
        for _ in range(sum(map(len, self._runs))):
            run = self._losers[0]
            yield self._runs[run][self._at[run]]
            self._at[run] += 1
            self._play(run)


def merge_index(captures: DataFrame) -> DataFrame:
    """Merge the sorted runs of index entries into one order by address, time and page.

    Each task merges one range of the order, and ranges follow each other.  Entries without
    an id come first among those of equal address and time.  An address with very many
    captures spreads over several ranges by time.
    """
    captures = captures.na.fill("", ["url_key", "captured_at"])
    names = captures.columns

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if not found:
            return
        table = pa.Table.from_batches(found).combine_chunks()
        keys = zip(*(table[c].to_pylist() for c in (*ORDER, "run")), strict=True)
        runs: dict[str, list[tuple]] = {}
        for row, (url, time, page, run) in enumerate(keys):
            runs.setdefault(run, []).append((url, time, page is not None, page or 0, row))
        order = [entry[-1] for entry in LoserTree(list(runs.values()))]
        yield from table.take(order).to_batches(max_chunksize=5000)

    by_range = captures.repartitionByRange(*ORDER).sortWithinPartitions("run", *ORDER)
    return by_range.select(names).mapInArrow(merge, captures.schema)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a fresh shared folder and return the merged index."""
    folder = new_work_dir(pages.sparkSession, "archives")
    return merge_index(read_archives(write_archives(pages, folder), folder))


def page_archive_index(spark: SparkSession, source_root: str) -> DataFrame:
    """The index of archives written from all pages.

    Pages carry no time of capture; their ids rise in the order of the crawl, so each counts
    as captured one second after the one before.
    """
    pages = spark.read.parquet(f"{source_root}/pages.parquet")
    time = F.timestamp_seconds(F.lit(int(START.timestamp())) + F.coalesce("page_id", F.lit(0)))
    dated = pages.withColumn("captured_at", F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    return archive_pages(dated).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"
    )
