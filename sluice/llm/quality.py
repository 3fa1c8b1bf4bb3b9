"""Quality scores from a small byte-level convolutional network, written in numpy.

A text is cut into overlapping chunks of 32 bytes, one every 16 bytes, up to its end.
Learned filters read each chunk: every byte as a learned vector, and for each distance of 2
to 16 bytes how many bytes repeat the one that far before.  Each filter keeps its largest
response over all chunks, and a logistic unit combines these into one probability.

The network is fitted on the driver from a bounded sample of labelled texts; scoring runs
where the texts are, with the weights (a few hundred kilobytes) sent along.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL = 16
LAGS = range(2, CELL + 1)
CHANNELS, FILTERS = 6, 16
#: Labelled texts to learn from, per label, and how many bytes of each: at most 60 MB on the driver, usually 10 MB.
SAMPLE_PER_LABEL, SAMPLE_BYTES = 1500, 20_000
#: Texts are scored this many bytes at a time, which takes about fifty times as much memory.
SLICE_BYTES = 1 << 19
#: Scores of at least this count as good quality.
THRESHOLD = 0.7


@dataclass
class QualityModel:
    """Weights: byte vectors, filters for the first and second half of a chunk, and the logistic unit."""

    vectors: np.ndarray
    first: np.ndarray
    second: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    offset: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality per text; a text's score does not depend on the others."""
        out, begin = np.zeros(len(texts)), 0
        while begin < len(texts):
            end, size = begin + 1, len(texts[begin])
            while end < len(texts) and size + len(texts[end]) <= SLICE_BYTES:
                size += len(texts[end])
                end += 1
            best = _pool(self, [t[:SLICE_BYTES] for t in texts[begin:end]])[0]
            # The rest of a very long text; two cells before each slice are read again, as what its first chunk looks back on.
            for at in range(SLICE_BYTES, size if end == begin + 1 else 0, SLICE_BYTES):
                best = np.maximum(best, _pool(self, [texts[begin][at - 2 * CELL : at + SLICE_BYTES]], skip=2)[0])
            out[begin:end] = _sigmoid(best @ self.out + self.offset)
            begin = end
        return out


def learnable(doc_id: Column | str) -> Column:
    """Whether a row may be learned from; a fourth of all ids is held out for measuring."""
    return F.crc32(F.coalesce(F.col(doc_id) if isinstance(doc_id, str) else doc_id, F.lit(-1)).cast("string")) % 4 != 2


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Fit on up to ``per_label`` texts of each label in ``labels`` (``doc_id``, ``quality``), none of them held out.

    The sample is the labelled documents with the smallest hashes of ``doc_id``, so it is the same
    on every run.  Of a text over ``SAMPLE_BYTES``, one piece of that length is learned from, at a
    place that depends on the hash.  Without labels, or with one label only, every text scores near
    that label's share; labels that belong to none of the documents are an error.
    """
    known = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & learnable("doc_id")).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    picked = [known.filter(F.col("quality") == q).orderBy(*order).limit(per_label) for q in (0, 1)]
    sample = F.broadcast(picked[0].union(picked[1]))
    data = F.coalesce("text", F.lit("")).cast("binary")
    pieces = F.ceil(F.octet_length(data) / SAMPLE_BYTES)
    start = F.when(pieces > 1, F.pmod(F.xxhash64("doc_id"), pieces) * SAMPLE_BYTES).otherwise(0).cast("int")
    text = F.substring(data, start + 1, F.lit(SAMPLE_BYTES)).alias("text")
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select(text, "quality", *order, F.xxhash64("text").alias("text_hash")).toPandas()
    if rows.empty and not labels.filter(learnable("doc_id") & F.col("quality").isin(0, 1)).isEmpty() and not docs.isEmpty():
        raise ValueError("none of the labels to learn from belongs to a document")
    rows = rows.sort_values("text_hash").drop_duplicates("doc_id").sort_values(list(rows.columns[2:4]))
    return train([bytes(t) for t in rows["text"]], rows["quality"].to_numpy(dtype=np.float64))


def score_quality(text: Column | str, model: QualityModel) -> Column:
    """The probability that a text is of good quality; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores([t.encode() for t in texts]))

    return score(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def train(texts: list[bytes], labels: np.ndarray, steps: int = 1200, batch: int = 32, seed: int = 7) -> QualityModel:
    """Fit by Adam on the logistic loss; both labels weigh the same."""
    random = np.random.RandomState(seed)
    width = CELL * CHANNELS + len(LAGS)
    model = QualityModel(
        random.normal(0, 0.5, (256, CHANNELS)).astype(np.float32),
        random.normal(0, 0.1, (width, FILTERS)).astype(np.float32),
        random.normal(0, 0.1, (width, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        random.normal(0, 0.3, FILTERS).astype(np.float32),
        np.zeros(1, np.float32),
    )
    if len(texts) == 0 or labels.min() == labels.max():
        model.out[:] = 0
        model.offset[:] = 0 if len(texts) == 0 else (4 if labels[0] else -4)
        return model
    share = labels.mean()
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    state = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in vars(model).items()}
    step = 0
    while step < steps:
        order = random.permutation(len(texts))
        for begin in range(0, len(order), batch):
            rows = order[begin : begin + batch]
            step += 1
            rate = 0.01 * (1 - step / (steps + 1))
            for name, grad in _gradients(model, [texts[i] for i in rows], labels[rows], weight[rows]).items():
                mean, square = state[name]
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad * grad - square)
                getattr(model, name)[...] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return model


def _gradients(model: QualityModel, texts: list[bytes], labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
    best, at, cells, data = _pool(model, texts)
    error = ((_sigmoid(best @ model.out + model.offset) - labels) * weight / len(texts)).astype(np.float32)
    # Only the chunk with the largest response of each filter has a part in the result.
    back = error[:, None] * model.out * (best > 0)
    first, second = cells[at], cells[at + 1]
    vectors = np.zeros_like(model.vectors)
    for rows, filters in ((at, model.first), (at + 1, model.second)):
        flow = (back[:, :, None] * filters.T[None])[:, :, : CELL * CHANNELS].reshape(-1, CHANNELS)
        np.add.at(vectors, data[rows].reshape(-1), flow)
    return {
        "vectors": vectors,
        "first": np.einsum("df,dfw->wf", back, first),
        "second": np.einsum("df,dfw->wf", back, second),
        "bias": back.sum(axis=0),
        "out": best.T @ error,
        "offset": error.sum(keepdims=True),
    }


def _pool(model: QualityModel, texts: list[bytes], skip: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per text and filter the largest response and the chunk it comes from; and the cells' inputs and bytes.

    Each text begins with an empty cell, so that no byte is compared with another text's.  The
    first ``skip`` chunks of each are left out.
    """
    padded = [b"\0" * CELL + t + b"\0" * (-len(t) % CELL if t else CELL) for t in texts]
    data = np.frombuffer(b"".join(padded), np.uint8)
    counts = np.array([len(p) // CELL for p in padded])
    inputs = np.empty((len(data) // CELL, CELL * CHANNELS + len(LAGS)), np.float32)
    inputs[:, : CELL * CHANNELS] = model.vectors[data].reshape(len(inputs), -1)
    same = np.zeros(len(data), bool)
    for i, lag in enumerate(LAGS):
        np.equal(data[lag:], data[:-lag], out=same[lag:])
        same &= data > 0
        inputs[:, CELL * CHANNELS + i] = same.reshape(-1, CELL).sum(axis=1, dtype=np.uint8) / np.float32(CELL)
    response = np.maximum((inputs @ model.first)[:-1] + (inputs @ model.second)[1:] + model.bias, 0)
    begins = np.cumsum(counts) - counts
    best = np.stack([response[b + skip : b + n - 1].max(axis=0) for b, n in zip(begins, counts)])
    at = np.stack([b + response[b : b + n - 1].argmax(axis=0) for b, n in zip(begins, counts)]) if len(texts) <= 64 else begins[:, None]
    return best, at, inputs, data.reshape(-1, CELL)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
