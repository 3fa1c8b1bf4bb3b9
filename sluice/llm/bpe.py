"""BPE encoding and decoding of a text column.

Chunks that documents share are encoded once per Python worker; see
:mod:`sluice.llm.tokens` for how cuts stay exact.  Memory is bounded by the caches
and one slice of a batch.  The tokenizer file must be readable at the same path on
every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from sluice.llm.tokens import decoder, encoder

#: Documents encoded and handed back at a time.
ROWS = 1000


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids", keep_text: bool = True) -> DataFrame:
    """``docs`` with the token ids of ``text`` in column ``ids`` (array of int); null texts have none.

    Special tokens written in a text are read as such; no token is added.  Without
    ``keep_text`` the texts are left out, and never travel back from the Python workers.
    """
    columns = [c for c in docs.columns if keep_text or c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), ROWS):
                part = batch.slice(begin, ROWS)
                found = encoder(tokenizer).encode(part.column(1), reuse_chunks=True)
                yield pa.RecordBatch.from_arrays([part.column(0), as_int_lists(found)], ["row", "ids"])

    packed = docs.select(F.struct(*columns).alias("row"), F.col(text).alias("text"))
    schema = packed.select("row").schema.add("ids", ArrayType(IntegerType()))
    return packed.mapInArrow(run, schema).select(*[F.col("row").getField(c).alias(c) for c in columns if c != ids], F.col("ids").alias(ids))


def decode(docs: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of ``ids`` in column ``text``, special tokens included; null ids give an empty text."""

    @F.pandas_udf("string")
    def texts(lists):
        arrays = pa.array(lists, pa.large_list(pa.uint32()))
        return _strings(decoder(tokenizer).decode(arrays))

    return docs.withColumn(text, texts(F.coalesce(F.col(ids), F.array().cast("array<int>"))))


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Count and SHA-256 of each text's ids (little-endian unsigned 32-bit), and SHA-256 of the decoded text.

    Takes ``doc_id`` and ``text``; returns one row per row.  Encoding and decoding run in
    one pass, so ids never travel back to the JVM.
    """
    import hashlib

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), ROWS):
                part = batch.slice(begin, ROWS)
                ids = encoder(tokenizer).encode(part.column(1), reuse_chunks=True)
                ends = ids.offsets.to_numpy()
                data = memoryview(ids.values.to_numpy()).cast("B")
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(ends[1:] - ends[:-1], pa.int64()),
                        pa.array([hashlib.sha256(data[4 * a : 4 * b]).hexdigest() for a, b in zip(ends.tolist(), ends[1:].tolist())]),
                        pa.array([hashlib.sha256(t).hexdigest() for t in decoder(tokenizer).decode(ids)]),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    schema = docs.select("doc_id").schema.add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def as_int_lists(ids: pa.LargeListArray) -> pa.ListArray:
    """The same lists with the offsets and signed ints that Spark's array<int> has."""
    return pa.ListArray.from_arrays(ids.offsets.cast(pa.int32()), ids.values.cast(pa.int32()))


def _strings(texts: list[bytes]):
    import pandas as pd

    return pd.Series([t.decode() for t in texts], dtype=object)
