"""Cleaning a text corpus in five stages, from raw documents to token counts.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents.  All but the last return the
columns of ``documents``.  A stage may read the other tables under ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import bpe, decontaminate, quality, repeats, simhash
from sluice.llm.queries import tokenizer_path
from sluice.session import new_work_dir, read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones among them."""
    model = quality.fit_quality(docs, read_table(spark, root, "labels"))
    return docs.filter(quality.score_quality("text", model) >= quality.THRESHOLD)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest ``doc_id``; repeated rows go too."""
    groups = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    # Groups without any id are told apart by their fingerprint.
    group = F.struct("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")))
    first = groups.groupBy(group.alias("group")).agg(F.min(F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)), "doc_id", "text_hash")).alias("kept"))
    kept = first.select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash"))
    same = docs["doc_id"].eqNullSafe(F.col("kept_id")) & (F.xxhash64(docs["text"]) == F.col("kept_hash"))
    # Rows are dealt by the kept ones' keys already, so dropping repeats costs no further shuffle.
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that an earlier document has; those with nothing left go."""
    cut = repeats.remove_repeats(docs).filter((F.length("text") > 0) | (F.col("removed.n_removed") == 0)).drop("removed")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document, for training."""
    ids = bpe.encode(docs.select("doc_id", "text"), tokenizer_path(), keep_text=False)
    return ids.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is stored in the shared folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
