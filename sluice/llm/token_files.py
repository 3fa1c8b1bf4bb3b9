"""Token ids on disk as ORC, one row per document in ascending ``doc_id`` order.

ORC stores integer columns run-length encoded in stripes, with a row index every
few thousand rows and, on ``doc_id``, a Bloom filter.  A scan therefore runs in
parallel by stripe, and a lookup of some documents skips the stripes and row
groups whose statistics exclude them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from sluice.llm.bpe import as_int_lists
from sluice.llm.tokens import encoder

#: 64 MB stripes hold about 30 million ids; a row group is the smallest unit a lookup reads.
ORC_OPTIONS = {
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "2000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.dictionary.key.threshold": "0",
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode ``text`` of every row and write (``doc_id``, ``ids``) to ``path``.

    Each document's ids end with ``end_id``; a null text has only that.  Files are
    ranges of ``doc_id`` in the order of the part numbers in their names, rows within a file ascend; rows
    without an id come first, and rows with equal ids are ordered by text.  Texts are
    shuffled before encoding, because ids are larger than texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 2000):
                part = batch.slice(begin, 2000)
                ids = encoder(tokenizer).encode(part.column(1))
                ends = ids.offsets.to_numpy()
                closed = np.insert(ids.values.to_numpy(), ends[1:], end_id)
                lists = pa.LargeListArray.from_arrays(pa.array(ends + np.arange(len(ends))), pa.array(closed))
                yield pa.RecordBatch.from_arrays([part.column(0), as_int_lists(lists)], ["doc_id", "ids"])

    rows = docs.select("doc_id", "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encoded = ordered.mapInArrow(run, rows.select("doc_id").schema.add("ids", ArrayType(IntegerType())))
    encoded.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """(``doc_id``, ``ids``) from files of :func:`write_token_files`; ``doc_ids`` is pushed down to the stripes."""
    rows = spark.read.orc(path)
    return rows if doc_ids is None else rows.filter(F.col("doc_id").isin(doc_ids))


def token_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    Ids are counted per stretch of rows read by one task and added up in file order, so
    no task sees more than one stretch.
    """

    @F.pandas_udf("long")
    def crc32(lists):
        return lists.map(lambda ids: zlib.crc32(np.asarray(ids, dtype="<u4").tobytes()))

    rows = spark.read.orc(path).select(
        "doc_id",
        F.col("_metadata.file_name").alias("file"),
        F.floor(F.col("_metadata.file_block_start")).alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.size("ids").cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )
    # By number: as text, part-100000 comes before part-99999.
    before = Window.orderBy(F.regexp_extract("file", r"^part-(\d+)", 1).cast("long"), "file", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("file", "block").agg(F.sum("n_tokens").alias("total"))
    starts = blocks.select("file", "block", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("file", "block").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .join(starts, ["file", "block"])
        .select("doc_id", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
    )
