"""The text corpus operators against brute-force versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sluice.llm import bpe, decontaminate, fingerprints, quality, queries, repeats, shards, simhash, token_files, warc, wrappers
from sluice.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents: random words, copies, near copies, shared passages, marks, long and empty texts."""
    pick = random.Random(5)
    words = [("".join(pick.choice("abcdeéñ") for _ in range(pick.randint(1, 7)))) for _ in range(400)]

    def text(n):
        return " ".join(pick.choice(words) for _ in range(n))

    passage = text(40)
    texts = [text(pick.randint(1, 90)) for _ in range(40)] + [text(6000)]
    texts += [texts[3], texts[3], texts[5] + " end", f"{text(20)} {passage}. {text(9)}", f"{passage}\n{text(30)}"]
    texts += ["", None, " ", "  a  b ", "<|endoftext|> x<|endoftext|>", "日本 語 テ　スト", "I'll don't  stop\t\n", "x" * 300, "ab " * 200, "Ünï 😀 ok 😀"]
    return [(i * 3 + 1, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA)


@pytest.fixture(scope="module")
def odd_docs(spark, corpus):
    """Repeated rows, missing and repeated ids, and columns named like the operators' results."""
    rows = [corpus[3], corpus[3], (None, corpus[4][1], None, None, None), (None, None, None, None, None), (corpus[5][0], "other text", None, None, 1)]
    return spark.createDataFrame([*corpus[:8], *rows], SCHEMA).withColumns({"removed": F.lit(1), "ids": F.lit(2), "block": F.lit(3), "hit": F.lit(4), "fingerprint": F.lit(5)})


@pytest.fixture(scope="module")
def empty_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_sketches_estimate_and_merge(spark, docs, odd_docs, empty_docs):
    rows = docs.select("doc_id", "text", fingerprints.sketch("text").alias("sketch"))
    found = {r.doc_id: r for r in rows.collect()}
    shingles = {i: _shingles(r.text) for i, r in found.items()}
    assert all(len(r.sketch) == min(128, len(shingles[i])) for i, r in found.items())
    pairs = rows.crossJoin(rows.limit(8).select(F.col("doc_id").alias("other"), F.col("sketch").alias("b")))
    a, b = F.col("sketch"), F.col("b")
    for r in pairs.select("doc_id", "other", fingerprints.resemblance(a, b).alias("r"), fingerprints.containment(a, b).alias("c"), fingerprints.distinct_shingles(a).alias("n")).collect():
        x, y = shingles[r.doc_id], shingles[r.other]
        assert abs(r.r - (len(x & y) / len(x | y) if x | y else 1)) < 0.15
        assert abs(r.c - (len(x & y) / len(x) if x else 1)) < 0.2
        assert abs(r.n - len(x)) <= 0.35 * len(x)
    merged = fingerprints.merge_sketches(rows.withColumn("k", F.lit(1)), ["k"]).first().sketch
    assert merged == sorted({h for r in found.values() for h in r.sketch})[:128]
    assert odd_docs.select(fingerprints.sketch("text")).count() == 13 and empty_docs.select(fingerprints.sketch("text")).count() == 0


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_next_row_over_block_borders(spark):
    ids = [5, 900, 901, 17, None, 400, 401, 2]
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids], "id long, v string")
    found = {r.v: r.next for r in fingerprints.with_next(rows, "id", "v", blocks=4).collect()}
    order = ["t901", "t900", "t401", "t400", "t17", "t5", "t2", "tNone"]
    assert found == dict(zip(order, order[1:] + order[:1]))


def test_ranges_are_even_despite_an_outlying_key(spark):
    rows = spark.range(1000).union(spark.range(10**15, 10**15 + 1)).withColumn("v", F.col("id"))
    found = {r.v: r.next for r in fingerprints.with_next(rows, "id", "v", blocks=8).collect()}
    assert found == {**{i: i - 1 for i in range(1, 1000)}, 0: 10**15, 10**15: 999}
    assert fingerprints._in_ranges(rows, "id", 8).groupBy("_block").count().agg(F.max("count")).first()[0] < 200


def test_simhash_groups_equal_all_pairs(docs, odd_docs, empty_docs):
    rows = simhash.near_duplicates(docs).collect()
    marks = {r.doc_id: r.fingerprint & (2**64 - 1) for r in rows}
    group = {i: i for i in marks}
    for _ in marks:
        group = {i: min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 4) for i in marks}
    assert {r.doc_id: r.component_id for r in rows} == group
    assert simhash.near_duplicates(odd_docs).count() == 13 and simhash.near_duplicates(empty_docs).count() == 0


def test_links_within_large_groups(spark, monkeypatch):
    """A bucket split into blocks still connects everything within the distance, with few links."""
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 16)
    pick = random.Random(3)
    marks = {0}
    while len(marks) < 300:
        marks.add(pick.choice(sorted(marks)) ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)))
    rows = spark.createDataFrame([(m - 2**64 if m >= 2**63 else m,) for m in marks], "fingerprint long")
    links = simhash.link_fingerprints(rows, 4)
    assert connected_components(links).agg(F.count_distinct("root"), F.count_distinct("node")).first()[:] == (1, 300)


def test_benchmark_windows_are_found_exactly(spark, corpus, docs, odd_docs, empty_docs):
    passage = corpus[44][1]
    items = [(1, passage), (2, corpus[0][1]), (3, "!"), (None, "a b"), (4, None), (10, corpus[7][1].upper()), (11, "ab ab ab ab")]
    items = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items.collect():
        words = _words(text)
        for i in range(max(1, len(words) - 9)) if words else []:
            windows.setdefault(tuple(words[i : i + 10]), set()).add("" if item is None else str(item))
    found = {r.doc_id: r for r in decontaminate.find_hits(docs, items).collect()}
    for doc_id, text, *_ in corpus:
        words, hit, whose = _words(text), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    whose |= ids
        assert (found[doc_id].n_hit, found[doc_id].items) == (len(hit), sorted(whose)) if hit else doc_id not in found
    assert decontaminate.drop_contaminated(docs, items).count() == len(corpus) - len(found)
    cut = {r.doc_id: r.text for r in decontaminate.cut_hits(docs, items).collect()}
    assert all(len(_words(cut[i])) == len(_words(t)) - (found[i].n_hit if i in found else 0) for i, t, *_ in corpus)
    assert decontaminate.cut_hits(odd_docs, items).columns == odd_docs.columns
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == len(corpus) and decontaminate.find_hits(empty_docs, items).count() == 0


def test_phrase_that_all_items_share(spark):
    """Made-up items and documents with one phrase in common: found exactly, in time that does not grow with the items."""
    phrase = "which of the following best describes"
    items = spark.createDataFrame([(i, f"{phrase} case {i} as it was seen in part {i} of the book") for i in range(4000)], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"we ask {phrase} case {i} " * 40 + f"{phrase} case {i} as it was seen") for i in range(200)], "doc_id long, text string")
    plan = decontaminate.find_hits(docs, items)
    found = {r.doc_id: r for r in plan.collect()}
    assert {i: (r["items"], r.n_hit) for i, r in found.items()} == {i: ([str(i)], 12) for i in range(200)}
    probed = decontaminate._find_windows(_probes_of(docs), decontaminate._windows(items, 10))
    assert probed.count() == 3 * 200


def _probes_of(docs):
    probes = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), decontaminate.words("text").alias("words"))
    return probes.select("*", F.explode(decontaminate._probes(F.col("words"), [10])).alias("p")).select("doc_id", "text_hash", "words", "p.at", "p.gram")


def _words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_repeated_passages_equal_brute_force(corpus, docs, odd_docs, empty_docs, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 3000)  # several blocks even here
    found = {r.doc_id: r.removed for r in repeats.remove_repeats(docs).collect()}
    seen = set()
    for doc_id, text, *_ in corpus:
        data = (text or "").encode()
        starts = [i for i in range(len(data) - 49) if data[i : i + 50] in seen]
        seen |= {data[i : i + 50] for i in range(len(data) - 49)}
        gone = {j for i in starts for j in range(i, i + 50)}
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        assert tuple(found[doc_id]) == (len(data), len(gone), spans, hashlib.sha256(kept).hexdigest())
    assert repeats.remove_repeats(odd_docs).count() == 13 and repeats.remove_repeats(empty_docs).count() == 0


def test_blocks_of_repeats_are_even_in_bytes(spark, monkeypatch):
    """Made-up texts: long ones with neighbouring ids, one longer than a block, and many without an id."""
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 20_000)
    pick = random.Random(3)
    texts = [(i, pick.randbytes(2000 if 300 <= i < 340 else 20).hex()) for i in range(400)]
    texts += [(None, pick.randbytes(1000).hex()) for _ in range(50)] + [(400, pick.randbytes(45_000).hex())]
    texts += [(401, texts[-1][1][19_000:61_000]), (402, texts[405][1] + "end"), (None, texts[405][1])]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    blocks = repeats._in_blocks(rows)[0].groupBy("block").agg(F.sum(F.octet_length("text"))).collect()
    assert max(size for _, size in blocks) < 60_000
    found = repeats.remove_repeats(rows).filter("removed.n_removed > 0 or doc_id = 400").orderBy("doc_id").collect()
    assert [(r.doc_id, r.removed.n_removed, r.removed.n_spans, r.text) for r in found] == [(400, 0, 0, texts[450][1]), (401, 42_000, 1, ""), (402, 2000, 1, "end")]


def test_bpe_equals_the_library(corpus, docs, odd_docs, empty_docs):
    from tokenizers import Tokenizer

    path = queries.tokenizer_path()
    library = Tokenizer.from_file(path)
    encoded = bpe.encode(docs, path)
    rows = {r.doc_id: r for r in bpe.decode(encoded, path).collect()}
    for doc_id, text, *_ in corpus:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[doc_id].ids == ids and rows[doc_id].decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(odd_docs, path).count() == 13 and bpe.encode(empty_docs, path).count() == 0


def test_token_files_round_trip(spark, corpus, docs, odd_docs, empty_docs, work):
    path = queries.tokenizer_path()
    token_files.write_token_files(docs, f"{work}/a", path)
    ids = {r.doc_id: r.ids for r in token_files.read_token_files(spark, f"{work}/a").collect()}
    start = 0
    for r in sorted(token_files.token_offsets(spark, f"{work}/a").collect()):
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids[r.doc_id]), zlib.crc32(np.array(ids[r.doc_id], "<u4").tobytes()))
        assert ids[r.doc_id][-1] == 0
        start += r.n_tokens
    assert token_files.read_token_files(spark, f"{work}/a", [4, 10]).count() == 2
    token_files.write_token_files(odd_docs, f"{work}/b", path)
    assert token_files.token_offsets(spark, f"{work}/b").count() == 13


def test_archive_round_trip(spark, work):
    big = "<p>ä</p>" * 300
    pages = [(1, "https://www.a.example/x?y#z", big), (2, "http://b.example:80/", big), (3, None, big), (4, "not a url", "short"), (5, "http://b.example:80/", None), (5, "http://b.example:80/", None), (None, "http://c.example", big)]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    warc.write_archive(pages, f"{work}/warc")
    rows = warc.read_captures(spark, f"{work}/warc", pages).collect()
    size, sha = len(big.encode()), hashlib.sha1(big.encode()).hexdigest()
    found = sorted(((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in rows), key=str)
    none = hashlib.sha1(b"").hexdigest()
    assert found == [(0, "revisit", 3, size, sha), (1, "revisit", 3, size, sha), (2, "revisit", 3, size, sha), (3, "response", None, size, sha),
                     (4, "response", None, 5, hashlib.sha1(b"short").hexdigest()), (5, "response", None, 0, none), (5, "response", None, 0, none)]
    one = warc.read_captures(spark, f"{work}/warc", spark.createDataFrame([("https://www.a.example/x?y",), ("http://none.example",)], "url string"))
    assert [r.page_id for r in one.collect()] == [1]
    assert warc.url_key("http://u@Sub.Ex.org:8080/a b?q#f") == "org,ex,sub:8080)/a%20b?q"


def test_captures_of_one_url_are_read_in_parts(spark, work, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_CAPTURES", 7)
    monkeypatch.setattr(warc, "FRAME_BYTES", 3000)
    pages = spark.range(200).select(F.col("id").alias("page_id"), F.when(F.col("id") % 2 == 0, "http://a.example/").alias("url"), F.repeat(F.col("id").cast("string"), 300).alias("html"))
    warc.write_archive(pages, f"{work}/warc")
    assert sorted(r.page_id for r in warc.read_captures(spark, f"{work}/warc", pages).collect()) == list(range(200))
    places = spark.read.parquet(f"{work}/warc/directory").count()
    assert places >= 200 / 7
    index = warc.find_captures(spark, f"{work}/warc", pages).toPandas()
    frames = list(warc._capture_reader(f"{work}/warc")(iter([index])))
    assert len(frames) > 20 and max(f["payload_bytes"].sum() for f in frames) < 3000 + 900


def test_quality_learns_and_holds_out(spark, sf_mid):
    found = queries.quality_scores(spark, sf_mid).join(spark.read.parquet(f"{sf_mid}/labels.parquet"), "doc_id").where("held_out")
    right, least, most = found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.min("score"), F.max("score")).first()
    assert right > 0.9 and 0 <= least <= most <= 1


def test_quality_scores_do_not_depend_on_neighbours(corpus):
    texts = [(t or "").encode() for _, t, *_ in corpus]
    model = quality.train(texts, np.arange(len(texts)) % 2, steps=3)
    together = model.scores(texts)
    assert np.allclose(together, [model.scores([t])[0] for t in texts], atol=1e-5)
    assert quality.train([], np.zeros(0)).scores([b""]) == 0.5


def test_shards_are_even_and_moves_are_few(docs, odd_docs):
    totals = [random.Random(i).randint(0, 100) for i in range(2000)]
    owner = shards.assign_slots(totals, 16)
    load = np.bincount(owner, totals, 16)
    assert load.max() - load.min() <= 100
    grown = shards.rebalance(owner, totals, 17)
    load = np.bincount(grown, totals, 17)
    assert load.max() <= 1.03 * load.mean() and np.mean(np.array(grown) != owner) < 0.08
    assert max(shards.rebalance(grown, totals, 16)) == 15


def test_slot_maps_are_versioned(spark, odd_docs, work):
    sized = odd_docs.select("doc_id", F.lit(1).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), shards.slot_of("doc_id", "text", 64).alias("virtual_slot"))
    first = shards.assign_slots(shards.slot_bytes(sized, 64), 3)
    shards.save_map(spark, f"{work}/m", first, 1)
    shards.save_map(spark, f"{work}/m", shards.rebalance(first, shards.slot_bytes(sized, 64), 4), 2)
    assert shards.load_map(spark, f"{work}/m").agg(F.max("shard")).first()[0] == 3
    places = {}
    for r in shards.place(sized, shards.load_map(spark, f"{work}/m", 1)).collect():
        places.setdefault(r.shard, []).append(r.slot)
    assert sum(map(len, places.values())) == 13 and all(sorted(p) == list(range(len(p))) for p in places.values())


PAGE = """<!DOCTYPE html><html><head><title>t</title><script>if (a<b) "</p>"</script></head><body><header><h2>Site</h2></header>
<div class="top-menu"><a href=x>Menu</a></div><div class="box"><p>Subscribe now</p><h1>{0} &amp; co</h1><p>First&nbsp;<b>{0}</b>
  line<br>two<p>Second {0}<div class='comment-list'><p>Nice!</p></div><form><p>Mail</p></form></div><!-- x --><footer>(c)</footer>"""


def test_page_text(spark):
    """Made-up pages of one host that share a template without an article element."""
    pages = [(i, f"http://h.example/{i}", PAGE.format(w)) for i, w in enumerate("alpha beta gamma delta epsilon zeta eta theta iota kappa".split())]
    odd = [(90, None, "<article>A &lt;b&gt; c</article> rest"), (91, "http://one.example", "plain < text"), (92, "http://one.example", None), (None, "http://one.example", "<nav>")]
    rows = spark.createDataFrame([*pages, *odd], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in wrappers.extract_text(rows).collect()}
    assert found[1] == "beta & co\n\nFirst beta line two\n\nSecond beta"
    assert (found[90], found[91], found[92], found[None]) == ("A <b> c", "plain < text", "", "")


def _page_texts(spark, pages):
    """Texts of made-up pages of one host."""
    rows = spark.createDataFrame([(i, f"http://h.example/{i}", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in wrappers.extract_text(rows).orderBy("page_id").collect()]


def test_page_text_of_every_layout(spark):
    long = "many words " * 6000
    posts = [f"<body><div class=post><p>Our shop is open</p><p>Post {i} {long}</p></div>" for i in range(5)]
    lists = [f"<body><div class=listing><p>All offers</p><p>Offer {i}</p></div>" for i in range(20)]
    found = _page_texts(spark, posts + lists)
    assert found == [f"Post {i} {long}".strip() for i in range(5)] + [f"Offer {i}" for i in range(20)]


def test_page_text_keeps_headlines(spark):
    pages = [f"<body><article><h1>Head {i}</h1><div class=body><p>{f'text {i} ' * 50}</p></div></article>" for i in range(8)]
    pages[0] = f"<body><article><h1>Head 0</h1><blockquote><p>{'quote ' * 90}</p></blockquote><p>End 0</p></article>"
    pages += [f"<body><div class=title><h1>Head {i}</h1></div><article><p>{f'text {i} ' * 50}</p></article>" for i in range(8, 16)]
    found = _page_texts(spark, pages)
    assert all(text.startswith(f"Head {i}\n\n") for i, text in enumerate(found)) and found[0].endswith("quote\n\nEnd 0")


def test_page_text_without_template_inside_article(spark):
    pages = [f"<body><article><h1>Head {i}</h1>{f'<p>text {i}</p>' * (i + 1)}<p>Call us today</p></article>" for i in range(6)]
    pages[2] = pages[2].replace("<h1>", "<blockquote>Call us today</blockquote><h1>")
    found = _page_texts(spark, pages)
    assert found[1] == "Head 1\n\ntext 1\n\ntext 1" and found[2].startswith("Call us today\n\nHead 2") and found[2].endswith("text 2")
    assert _page_texts(spark, pages[:2])[0].endswith("Call us today")


def test_pipeline_keeps_clean_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, sf_mid).collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect()}
    assert 0.6 * docs.count() < len(kept) < docs.count()
    assert np.mean([labels[i] for i in kept if i in labels]) > 0.97


def test_stages_take_odd_rows(spark, odd_docs, sf_small):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_docs, sf_small).count() <= 13
