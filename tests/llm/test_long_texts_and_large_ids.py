"""Cases that only large corpora have: long labelled texts, hashed ids, very many files."""

from __future__ import annotations

import glob
import os
import random
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import quality, queries, token_files, warc


def _text(pick, good, size):
    """Made-up text: varied words, or a few words over and over."""
    words = ["".join(pick.choice("abcdefghijklmnoprstuvwy") for _ in range(pick.randint(2, 9))) for _ in range(300 if good else 2)]
    out = []
    while sum(map(len, out)) < size:
        out.append(pick.choice(words))
    return " ".join(out)


def test_learns_from_long_texts(spark, monkeypatch):
    monkeypatch.setattr(quality, "SAMPLE_BYTES", 1500)
    pick = random.Random(6)
    rows = [(n, _text(pick, n % 2 == 1, pick.randint(2000, 5000)), n % 2) for n in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    right = (quality.score_quality("text", model) > 0.5).cast("int") == F.col("quality")
    assert docs.filter(~quality.learnable("doc_id")).agg(F.avg(right.cast("int"))).first()[0] > 0.9


def test_labels_of_other_documents_are_an_error(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    labels = spark.range(100, 200).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("quality"))
    with pytest.raises(ValueError, match="belongs to a document"):
        quality.fit_quality(docs, labels)
    assert quality.fit_quality(docs.limit(0), labels).scores([b"x"]) == quality.fit_quality(docs, labels.limit(0)).scores([b"x"]) == 0.5


def test_slices_of_a_long_text_score_as_one(monkeypatch):
    texts = [_text(random.Random(n), True, 100 + 37 * n).encode() for n in range(30)]
    model = quality.train(texts, np.arange(30) % 2, steps=20)
    whole = model.scores(texts)
    monkeypatch.setattr(quality, "SLICE_BYTES", 64)
    assert np.allclose(model.scores(texts), whole, atol=1e-6)


def test_archive_keeps_large_page_ids(spark, work):
    large, html = 2**60 + 1, "<p>" + "made up " * 200
    pages = spark.createDataFrame([(large, "http://a.net/1", html), (large + 2, "http://a.net/2", html), (None, "http://a.net/3", "x"), (large + 5, None, None)], "page_id long, url string, html string")
    warc.write_archive(pages, f"{work}/warc")
    found = {(r.page_id, r.record_type, r.refers_to) for r in warc.read_captures(spark, f"{work}/warc", pages).collect()}
    assert found == {(large, "revisit", large + 2), (large + 2, "response", None), (None, "response", None), (large + 5, "response", None)}


def test_token_files_follow_their_numbers(spark, work):
    tokenizer = queries.tokenizer_path()
    os.mkdir(f"{work}/all")
    for first, number in ((1, 99_999), (3, 100_000)):
        docs = spark.range(first, first + 2).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), F.col("id").cast("int")).alias("text"))
        token_files.write_token_files(docs.coalesce(1), f"{work}/{number}", tokenizer)
        for n, file in enumerate(sorted(glob.glob(f"{work}/{number}/part-*"))):
            shutil.copy(file, f"{work}/all/part-{number}-{n}.orc")
    found = sorted((r.doc_id, r.start, r.n_tokens) for r in token_files.token_offsets(spark, f"{work}/all").collect())
    assert [start for _, start, _ in found] == [0, *np.cumsum([n for *_, n in found])[:-1]]
