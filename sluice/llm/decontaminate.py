"""Benchmark decontamination: which training documents hold passages of test items.

A window is ten consecutive words of an item (all words of a shorter one).  Test
windows are few, so their n-grams are broadcast as a hash table while documents are
scanned once.  A document need not be probed at every word: any place where a window of
ten words occurs covers one six-word gram that starts at a multiple of five, so only
those are looked up.  Where one is known, the five windows that could hold it there are looked
up whole, by hash, and compared word by word.  So a phrase that many items share costs a
document no more than a rare one.

Words are runs of digits, ASCII letters (A-Z lower-cased) and characters beyond ASCII.
Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
#: Bytes of windows broadcast at a time; a larger benchmark is scanned for in several passes.
MAX_BROADCAST_BYTES = 128 << 20
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column | str) -> Column:
    """The words of a text as written; a null text has none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), NOT_WORD), "")


def find_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Documents that hold a window of ``benchmark`` (``item_id``, ``text``); clean ones have no row.

    Returns ``doc_id``, ``text_hash`` (XXH64 of the text, to tell rows with one id apart),
    ``spans`` (array of ``start``, ``end`` in words, sorted, may overlap), ``n_hit`` (words
    inside any span) and ``items`` (their ids as strings, sorted; an item without an id counts
    as the empty string).  Equal rows have one result.
    """
    windows = _windows(benchmark, window_words).checkpoint()
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())
    # A window's row and its grams take some 200 bytes beside its text and items.
    total = windows.agg(F.sum(200 + F.octet_length("window") + F.octet_length(F.array_join("items", ",")))).first()[0] or 0
    passes = -(-total // MAX_BROADCAST_BYTES) or 1
    probes = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words("text").alias("words"))
    probes = probes.select("*", F.explode(_probes(F.col("words"), sizes)).alias("probe")).select("doc_id", "text_hash", "words", F.col("probe.at").alias("at"), F.col("probe.gram").alias("gram"))
    found = reduce(DataFrame.union, (_find_windows(probes, windows.filter(F.pmod("key", F.lit(passes)) == p)) for p in range(passes)))
    spans = F.array_sort(F.array_distinct(F.transform("found", lambda s: F.struct(s["start"], s["end"]))))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, s: F.struct(
            F.greatest(done["end"], s["end"]).alias("end"),
            (done["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(done["end"], s["start"]))).alias("n"),
        ),
    )["n"]
    return (
        found.groupBy("doc_id", "text_hash")
        .agg(F.collect_list(F.struct("start", "end", "items")).alias("found"))
        .select("doc_id", "text_hash", spans.alias("spans"), F.array_sort(F.array_distinct(F.flatten("found.items"))).alias("items"))
        .select("doc_id", "text_hash", "spans", covered.alias("n_hit"), "items")
    )


def attach_hits(docs: DataFrame, hits: DataFrame, how: str = "left") -> DataFrame:
    """``docs`` joined with the result of :func:`find_hits` as struct column ``benchmark_hit``."""
    packed = hits.select(F.struct(*hits.columns).alias("benchmark_hit"))
    same = docs["doc_id"].eqNullSafe(F.col("benchmark_hit.doc_id")) & (F.xxhash64(docs["text"]) == F.col("benchmark_hit.text_hash"))
    return docs.join(packed, same, how)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold any test window."""
    return attach_hits(docs, find_hits(docs, benchmark), "left_anti")


def cut_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the words inside test windows cut from ``text``, each with the marks before it."""
    word = NOT_WORD[:-1].replace("[", "[^") + "+"
    pieces = F.regexp_extract_all("text", F.lit(f"(?s){NOT_WORD[:-1]}*{word}"), 0)
    tail = F.regexp_extract("text", f"(?s)({NOT_WORD[:-1]}*)$", 1)
    outside = F.filter(pieces, lambda p, i: ~F.exists("benchmark_hit.spans", lambda s: (s["start"] <= i) & (i < s["end"])))
    cut = F.when(F.col("benchmark_hit").isNull(), F.col("text")).otherwise(F.concat(F.array_join(outside, ""), tail))
    joined = attach_hits(docs, find_hits(docs, benchmark))
    return joined.select(*[cut.alias(c) if c == "text" else docs[c] for c in docs.columns])


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """The different windows of all items: ``size``, ``window`` (its words), ``key`` (hash) and ``items``."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words(_lower_ascii(F.col("text"))).alias("words"))
    size = F.least(F.size("words"), F.lit(window_words))
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    return (
        items.filter(F.size("words") > 0)
        .select("item", size.alias("size"), F.explode(F.transform(starts, lambda i: F.array_join(F.slice("words", i, size), " "))).alias("window"))
        .groupBy("size", "window")
        .agg(F.collect_set("item").alias("items"))
        .withColumn("key", F.xxhash64("size", "window"))
    )


def _find_windows(probes: DataFrame, windows: DataFrame) -> DataFrame:
    """Where ``windows`` occur, from the probes that hit one of their grams: ``doc_id``, ``text_hash``, ``start``, ``end`` and ``items``."""
    stride = F.greatest(F.lit(1), F.floor(F.col("size") / 2).cast("int"))
    offsets = F.sequence(F.lit(0), stride - 1)
    gram = F.xxhash64("size", F.transform(F.slice("parts", F.col("offset") + 1, F.col("size") - stride + 1), lambda w: F.lower(w)))
    split = windows.select("size", F.split("window", " ").alias("parts"))
    grams = split.select("*", F.explode(offsets).alias("offset")).select(gram.alias("gram"), "size").distinct()
    # The windows around a probe that hold its gram.
    places = F.filter(F.transform(offsets, lambda n: F.col("at") - n), lambda start: (start >= 0) & (start + F.col("size") <= F.size("words")))
    near = probes.join(F.broadcast(grams), "gram").select("doc_id", "text_hash", "words", "size", F.explode(places).alias("start"))
    text = _lower_ascii(F.array_join(F.slice("words", F.col("start") + 1, F.col("size")), " "))
    near = near.select("doc_id", "text_hash", "start", "size", text.alias("text")).withColumn("key", F.xxhash64("size", "text"))
    same = near.join(F.broadcast(windows.select("key", "size", "window", "items")), ["key", "size"]).filter(F.col("text") == F.col("window"))
    return same.select("doc_id", "text_hash", "start", (F.col("start") + F.col("size")).alias("end"), "items")


def _probes(text_words: Column, sizes: list[int]) -> Column:
    """The grams to look up in a document, for each size of window that the benchmark has."""
    none = F.array().cast("array<struct<at:int,gram:bigint>>")
    out = [none]
    for size in sizes:
        stride = max(1, size // 2)
        length = size - stride + 1
        places = F.when(F.size(text_words) >= length, F.sequence(F.lit(0), F.floor((F.size(text_words) - length) / stride).cast("int")))
        out.append(F.coalesce(F.transform(places, _probe(text_words, size, stride, length)), none))
    return F.concat(*out)


def _probe(text_words: Column, size: int, stride: int, length: int) -> Callable[[Column], Column]:
    def probe(k: Column) -> Column:
        gram = F.xxhash64(F.lit(size), *[F.lower(F.get(text_words, k * stride + n)) for n in range(length)])
        return F.struct((k * stride).alias("at"), gram.alias("gram"))

    return probe


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
