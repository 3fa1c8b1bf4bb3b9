"""The operators applied to whole tables: ``documents``, ``pages``, ``benchmark`` and ``labels`` under a root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import bpe, decontaminate, quality, repeats, shards, simhash, token_files, url_filters, warc, wrappers
from sluice.session import new_work_dir, read_table

TOKENIZER_FILE = "byte_bpe_50k.json"

#: What ``url_verdicts`` does with hosts and paths that begin like this.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups: four-word SimHash fingerprints, linked at four or fewer differing bits."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie inside test passages, and of which items."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    hits = decontaminate.find_hits(docs, read_table(spark, root, "benchmark"))
    items = F.coalesce("benchmark_hit.items", F.array().cast("array<string>"))
    n_hit = F.coalesce("benchmark_hit.n_hit", F.lit(0)).cast("long")
    return decontaminate.attach_hits(docs, hits).select(
        "doc_id",
        F.size(decontaminate.words("text")).cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def token_id_files(spark: SparkSession, root: str, tokenizer: str | None = None, path: str | None = None) -> DataFrame:
    """Token ids of all documents written to ORC files and read back: where each document starts, its length and checksum."""
    path = path or new_work_dir(spark, "token-ids")
    token_files.write_token_files(read_table(spark, root, "documents"), path, tokenizer or tokenizer_path())
    return token_files.token_offsets(spark, path)


def bpe_round_trip(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Each document encoded and decoded: number and checksum of its ids, checksum of the decoded text."""
    return bpe.round_trip(read_table(spark, root, "documents"), tokenizer or tokenizer_path())


def virtual_slot_shards(spark: SparkSession, root: str, count: int = 16, map_path: str | None = None) -> DataFrame:
    """Documents in ``count`` shards of nearly equal bytes, through a stored slot map."""
    docs = read_table(spark, root, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    sized = docs.select("doc_id", "text", size.alias("size"), shards.slot_of("doc_id", "text").alias("virtual_slot"))
    map_path = map_path or new_work_dir(spark, "slot-map")
    shards.save_map(spark, map_path, shards.assign_slots(shards.slot_bytes(sized), count), version=1)
    records = sized.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "virtual_slot")
    return shards.place(records, shards.load_map(spark, map_path)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the bytes inside 50-byte strings that an earlier document has, and a checksum of the rest."""
    cut = repeats.remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "removed.*")


def web_archive(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """All pages written to WARC files and read back through the capture index."""
    pages, path = read_table(spark, root, "pages"), path or new_work_dir(spark, "archive")
    warc.write_archive(pages, path)
    return warc.read_captures(spark, path, pages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, from a network fitted on the labelled documents that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read_table(spark, root, "labels"))
    return docs.select("doc_id", (~quality.learnable("doc_id")).alias("held_out"), quality.score_quality("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= quality.THRESHOLD).cast("int")
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return wrappers.extract_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, root: str, rules: tuple[tuple[str, str], ...] = URL_RULES) -> DataFrame:
    """Whether the URL of each page is blocked or allowed, and by which rule."""
    listed = spark.createDataFrame(list(rules), "rule string, verdict string")
    return url_filters.judge_urls(read_table(spark, root, "pages").select("page_id", "url"), listed).select("page_id", "judged.*")
