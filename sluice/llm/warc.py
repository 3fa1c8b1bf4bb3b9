"""Web archives: WARC files with a two-level capture index.

Every record is a gzip member of its own, so it can be read alone.  The index lists all
captures by the URL with its host reversed (``org,example)/page``), sorted and cut into
compressed blocks.  A sparse directory holds the first key of each block.  URLs are found in
three steps, each spread anew: bisection in the directory names blocks, the blocks name
records, and only the bytes of these records are read, in the order of the archive.  So the
captures of one URL, however many, are read by many tasks.

Tasks write files under new names and return where each record lies; a task that runs
again writes another file, and only records that the index names are ever read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.storage import open_folder, stored

#: Payloads of at least this many bytes are stored once; shorter ones are not worth a reference.
MIN_REVISIT_BYTES = 1000
BLOCK_CAPTURES = 1000
#: Payloads handed on at a time when records are read; a longer single one is still whole.
FRAME_BYTES = 8 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL = re.compile(r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(:\d+)?([^#]*)", re.I)


def url_key(url: str | None) -> str:
    """The sort key of a URL: reversed host, port, path and query; the fragment is dropped.  Null has the empty key."""
    found = _URL.match(url or "")
    if not found:
        return " ".join((url or "").split())
    host, port, rest = found.groups()
    return "".join([",".join(reversed(host.lower().split("."))), port or "", ")", re.sub(r"\s", "%20", rest) or "/"])


def write_archive(pages: DataFrame, path: str) -> None:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) as a record under ``path``, and the index.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES``, the one with the largest
    ``page_id`` is a response and the others revisit it; a repeated row of that page is a response too.
    A null ``html`` is an empty payload.  A null ``page_id`` comes before all others.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    long_rows = rows.filter(F.octet_length("html") >= MIN_REVISIT_BYTES)
    # Only payloads that occur more than once, each with one row.
    repeated = long_rows.groupBy("digest").agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")).filter("n > 1")
    marked = rows.join(stored(repeated.drop("n"), "repeated-payloads"), "digest", "left")
    refers_to = F.when(F.col("page_id").isNull() | (F.col("page_id") < F.col("response_id")), F.col("response_id"))
    # Ids as text: pandas turns nullable integers into floats, which are exact up to 2^53 only.
    captures = marked.select(F.col("page_id").cast("string"), "url", "html", refers_to.cast("string").alias("refers_to"))
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = stored(captures.mapInPandas(_record_writer(path, written), "key string, file string, begin long, size long"), "captures")
    ordered = index.repartitionByRange("key", "file", "begin").sortWithinPartitions("key", "file", "begin")
    ordered.mapInPandas(_block_writer(path), "key string, last string, file string, begin long, size long").write.parquet(f"{path}/directory")


def read_captures(spark: SparkSession, path: str, urls: DataFrame) -> DataFrame:
    """All captures of the ``url`` column of ``urls``, each once, whatever its repeats.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest``
    (hex SHA-1) and ``payload`` (null for a revisit; its length and digest are those of the
    full payload).
    """
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    # A set number of partitions: places are small rows, and Spark would join those of many large records.
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = find_captures(spark, path, urls).repartitionByRange(width, "file", "begin").sortWithinPartitions("file", "begin")
    return places.mapInPandas(_capture_reader(path), schema)


def find_captures(spark: SparkSession, path: str, urls: DataFrame) -> DataFrame:
    """Where the captures of the ``url`` column of ``urls`` lie: ``file``, ``begin`` and ``size``."""
    key = F.udf(url_key, "string", useArrow=True)
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = urls.select(key("url").alias("key")).distinct().repartitionByRange("key").sortWithinPartitions("key")
    blocks = keys.mapInPandas(_block_finder(path), "key string, file string, begin long, size long")
    return blocks.repartition(width, "file", "begin").sortWithinPartitions("file", "begin", "key").mapInPandas(_block_reader(path), "file string, begin long, size long")


def _record_writer(path: str, written: str):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, folder = open_folder(path)
        name, begin = f"{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for frame in frames:
                rows = []
                for page_id, url, html, refers_to in frame.itertuples(index=False):
                    record = gzip.compress(_record(page_id, url, html.encode(), refers_to, written), 5, mtime=0)
                    out.write(record)
                    rows.append((url_key(url), name, begin, len(record)))
                    begin += len(record)
                yield pd.DataFrame(rows, columns=["key", "file", "begin", "size"])

    return run


def _record(page_id, url: str | None, payload: bytes, refers_to, written: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = not pd.isna(refers_to)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_record_id(page_id)}",
        f"WARC-Date: {written}",
        f"WARC-Target-URI: {re.sub(r'[\r\n]+', '%0A', url or '')}",
        "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_record_id(refers_to)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _record_id(page_id) -> str:
    return "<urn:page:>" if pd.isna(page_id) else f"<urn:page:{int(page_id)}>"


def _block_writer(path: str):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, folder = open_folder(path)
        name, begin, kept = f"{uuid.uuid4().hex}.index.gz", 0, []
        with system.open_output_stream(f"{folder}/{name}", compression=None) as out:

            def block(lines: list[str]) -> tuple[str, str, str, int, int]:
                nonlocal begin
                data = gzip.compress("\n".join(lines).encode(), mtime=0)
                out.write(data)
                begin += len(data)
                return lines[0].split("\t")[0], lines[-1].split("\t")[0], name, begin - len(data), len(data)

            for frame in frames:
                kept += [f"{k}\t{f}\t{b}\t{s}" for k, f, b, s in frame.itertuples(index=False)]
                whole = len(kept) // BLOCK_CAPTURES * BLOCK_CAPTURES
                rows = [block(kept[i : i + BLOCK_CAPTURES]) for i in range(0, whole, BLOCK_CAPTURES)]
                kept = kept[whole:]
                yield pd.DataFrame(rows, columns=["key", "last", "file", "begin", "size"])
            if kept:
                yield pd.DataFrame([block(kept)], columns=["key", "last", "file", "begin", "size"])

    return run


def _block_finder(path: str):
    """The index blocks that may name captures of each key; keys come sorted.

    Of the directory, only the entries between a frame's first and last key are read.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import parquet

        system, folder = open_folder(path)
        for frame in frames:
            if frame.empty:
                continue
            between = [("key", "<=", frame["key"].iloc[-1]), ("last", ">=", frame["key"].iloc[0])]
            directory = parquet.read_table(f"{folder}/directory", filesystem=system, filters=between).sort_by([("key", "ascending"), ("last", "ascending")])
            firsts, lasts, places = directory["key"].to_pylist(), directory["last"].to_pylist(), directory.select(["file", "begin", "size"]).to_pandas()
            begins = [bisect_left(lasts, key) for key in frame["key"]]
            counts = [bisect_right(firsts, key) - begin for key, begin in zip(frame["key"], begins)]
            at = [i for begin, count in zip(begins, counts) for i in range(begin, begin + count)]
            yield places.iloc[at].assign(key=frame["key"].repeat(counts).to_numpy())[["key", "file", "begin", "size"]]

    return run


def _block_reader(path: str):
    """The places of the captures that each block names for its keys."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, lines, keys = None, [], []
        with _Records(path) as records:
            for frame in frames:
                rows = []
                for key, *place in frame[["key", "file", "begin", "size"]].itertuples(index=False):
                    if place != last:
                        lines = [line.split("\t") for line in records.read(*place).decode().split("\n")]
                        last, keys = place, [line[0] for line in lines]
                    rows += [(file, int(begin), int(size)) for _, file, begin, size in lines[bisect_left(keys, key) : bisect_right(keys, key)]]
                    if len(rows) >= BLOCK_CAPTURES:
                        yield pd.DataFrame(rows, columns=["file", "begin", "size"])
                        rows = []
                yield pd.DataFrame(rows, columns=["file", "begin", "size"])

    return run


def _capture_reader(path: str):
    columns = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def table(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=columns, dtype=object).astype({"page_id": "Int64", "refers_to": "Int64"})

        rows, held = [], 0
        with _Records(path) as records:
            for frame in frames:
                for place in frame[["file", "begin", "size"]].itertuples(index=False):
                    rows.append(_parse(records.read(*place)))
                    held += len(rows[-1][-1] or b"")
                    if held >= FRAME_BYTES or len(rows) >= BLOCK_CAPTURES:
                        yield table(rows)
                        rows, held = [], 0
            if rows:
                yield table(rows)

    return run


class _Records:
    """Reads gzip members of the archive's files; the file read last stays open."""

    def __init__(self, path: str):
        self._system, self._folder = open_folder(path)
        self._name = self._file = None

    def __enter__(self) -> _Records:
        return self

    def __exit__(self, *_) -> None:
        if self._file:
            self._file.close()

    def read(self, name: str, begin: int, size: int) -> bytes:
        if name != self._name:
            self.__exit__()
            self._name, self._file = name, self._system.open_input_file(f"{self._folder}/{name}")
        self._file.seek(int(begin))
        return gzip.decompress(self._file.read(int(size)))


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = _page_id(fields["WARC-Record-ID"])
    url = fields.get("WARC-Target-URI") or None
    if fields["WARC-Type"] == "revisit":
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return page, url, "revisit", _page_id(fields["WARC-Refers-To"]), length, digest, None
    return page, url, "response", None, len(payload), hashlib.sha1(payload).hexdigest(), payload


def _page_id(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None
