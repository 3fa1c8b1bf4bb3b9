"""The operators applied to whole tables, against plain versions of what each query returns."""

from __future__ import annotations

import hashlib
import re
import zlib
from array import array
from collections import Counter, defaultdict

import pytest
import xxhash
from tokenizers import Tokenizer

from sluice.llm import queries


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text for r in sorted(rows)}


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _found(frame):
    rows = frame.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r)[1:] for r in rows}


def test_simhash_groups(spark, odd_dir, texts):
    marks = {}
    for doc_id, text in texts.items():
        words = re.findall("[^\x20\x09-\x0d]+", _lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[n : n + 4]), seed=42) for n in range(max(1, len(words) - 3))] if words else []
        marks[doc_id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    root = {m: min(i for i in marks if marks[i] == m) for m in marks.values()}
    near = {m: [n for n in root if (m ^ n).bit_count() <= 4] for m in root}
    while root != (lower := {m: min(root[n] for n in near[m]) for m in root}):
        root = lower
    assert _found(queries.simhash_groups(spark, odd_dir)) == {i: (f"{m:016x}", root[m]) for i, m in marks.items()}


def test_benchmark_hits(spark, odd_dir, texts):
    def words(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", _lower(text))

    windows = defaultdict(set)
    for item in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect():
        parts = words(item.text)
        for n in range(max(1, len(parts) - 9)) if parts else []:
            windows[tuple(parts[n : n + 10])].add("" if item.item_id is None else str(item.item_id))
    expected = {}
    for doc_id, text in texts.items():
        parts, hit, items = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for n in range(len(parts) - size + 1):
                if (window := tuple(parts[n : n + size])) in windows:
                    hit.update(range(n, n + size))
                    items |= windows[window]
        expected[doc_id] = (len(parts), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))
    assert _found(queries.benchmark_hits(spark, odd_dir)) == expected and any(e[-1] for e in expected.values())


def test_token_files_and_bpe(spark, odd_dir, texts):
    tokenizer, start, files, trip = Tokenizer.from_file(queries.tokenizer_path()), 0, {}, {}
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        trip[doc_id] = (len(ids), hashlib.sha256(array("I", ids).tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
        files[doc_id] = (start, len(ids) + 1, zlib.crc32(array("I", [*ids, 0]).tobytes()))
        start += len(ids) + 1
    assert _found(queries.token_id_files(spark, odd_dir)) == files
    assert _found(queries.bpe_round_trip(spark, odd_dir)) == trip


def test_web_archive(spark, odd_dir):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()}
    last = {html: max(i for i in pages if pages[i] == html) for html in set(pages.values())}
    expected = {}
    for page_id, html in pages.items():
        revisit = len(html) >= 1000 and last[html] != page_id
        expected[page_id] = (len(html), hashlib.sha1(html).hexdigest(), "revisit" if revisit else "response", last[html] if revisit else None)
    assert _found(queries.web_archive(spark, odd_dir)) == expected


def test_repeated_passages(spark, odd_dir, texts):
    seen, expected = set(), {}
    for doc_id, text in texts.items():
        data = (text or "").encode()
        windows = [data[n : n + 50] for n in range(len(data) - 49)]
        gone = bytearray(len(data))
        for n, window in enumerate(windows):
            if window in seen:
                gone[n : n + 50] = b"\1" * 50
        seen.update(windows)
        kept = bytes(b for b, cut in zip(data, gone) if not cut)
        expected[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    assert _found(queries.repeated_passages(spark, odd_dir)) == expected


def test_shards(spark, odd_dir, texts):
    rows = queries.virtual_slot_shards(spark, odd_dir).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    load, places = Counter(), defaultdict(list)
    for r in rows:
        load[r.shard] += r["size"]
        places[r.shard].append(r.slot)
        assert r.law == "bytes" and r.grown_shard is None
    assert set(load) == set(range(16)) and all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(load.values()) - min(load.values()) <= max(r["size"] for r in rows)
