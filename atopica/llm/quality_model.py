"""Document quality by a small convolutional network over bytes, in numpy.

Each filter looks at ``WIDTH`` neighbouring bytes. Its responses are averaged over chunks of ``2 * STEP`` bytes that overlap by
half and cover the whole text; the strongest chunk of each filter counts, and a logistic unit combines the filters into one
probability. A text of any length therefore takes the same small memory, and a bad passage shows wherever it stands.

The network is trained by gradient steps on at most ``TRAIN_LIMIT`` labelled texts of at most ``TRAIN_BYTES`` bytes each,
taken in hash order; scoring has no such bounds. Training is deterministic.

Odd input: null and empty texts have one chunk of padding and get the score learned for it; labels that are null are ignored;
repeated rows are scored each. Without both kinds of label every score is the share of label 1 (0.5 without labels). Other
columns pass through; a column named ``score`` is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WIDTH = 4
FILTERS = 8
STEP = 128
BLOCK_STEPS = 512
TRAIN_LIMIT = 4000
TRAIN_BYTES = 20_000
EPOCHS = 12
BATCH = 32
RATE = 0.02
KEEP_AT = 0.3


@dataclass
class ByteNet:
    """table[k, byte, filter]: what a byte at place k of the window adds to each filter."""

    table: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Filter responses at every place of ``data`` that has a whole window."""
        n = len(data) - WIDTH + 1
        out = np.take(self.table[0], data[:n], axis=0)
        for k in range(1, WIDTH):
            out += np.take(self.table[k], data[k : k + n], axis=0)
        out += self.bias
        return np.maximum(out, 0, out=out)

    def pooled(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The strongest chunk mean of each filter and the step at which that chunk starts."""
        data = padded(text)
        steps = (len(data) - WIDTH + 1) // STEP
        sums = np.concatenate([
            self.responses(data[i * STEP : min(i + BLOCK_STEPS, steps) * STEP + WIDTH - 1]).reshape(-1, STEP, FILTERS).sum(axis=1)
            for i in range(0, steps, BLOCK_STEPS)
        ])
        chunks = (sums[:-1] + sums[1:]) / (2 * STEP)
        best = chunks.argmax(axis=0)
        return chunks[best, np.arange(FILTERS)], best

    def score(self, text: str | None) -> float:
        peaks, _ = self.pooled((text or "").encode("utf-8", "surrogatepass"))
        return float(sigmoid(peaks @ self.weights + self.offset))


def padded(text: bytes) -> np.ndarray:
    """The bytes, filled up with spaces to whole steps: two at least, plus the rest of the last window."""
    steps = max(2, -(-len(text) // STEP))
    return np.frombuffer(text.ljust(steps * STEP + WIDTH - 1, b" "), np.uint8)


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adam:
    def __init__(self, values: list[np.ndarray], rate: float):
        self.values, self.rate, self.t = values, rate, 0
        self.mean, self.square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.t += 1
        for v, m, s, g in zip(self.values, self.mean, self.square, gradients):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            v -= self.rate * (m / (1 - 0.9**self.t)) / (np.sqrt(s / (1 - 0.999**self.t)) + 1e-8)


def train(texts: list[bytes], labels: np.ndarray, seed: int = 0) -> ByteNet:
    """Fit the network by logistic loss."""
    rng = np.random.default_rng(seed)
    share = float(labels.mean()) if len(labels) else 0.5
    table = rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32)
    net = ByteNet(table, np.full(FILTERS, 0.1, np.float32), np.zeros(FILTERS, np.float32), 0.0)
    if share in (0.0, 1.0) or not len(labels):
        net.offset = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
        return net
    net.weights[:] = np.where(np.arange(FILTERS) % 2, 0.5, -0.5)
    offset = np.array([np.log(share / (1 - share))], np.float32)
    optimizer = Adam([net.table, net.bias, net.weights, offset], RATE)
    places, window = np.arange(2 * STEP), np.arange(WIDTH)[:, None, None]
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            chosen = order[at : at + BATCH]
            grads = [np.zeros_like(v) for v in optimizer.values]
            for i in chosen:
                peaks, best = net.pooled(texts[i])
                error = float(sigmoid(peaks @ net.weights + offset[0]) - labels[i]) / len(chosen)
                grads[2] += error * peaks
                grads[3] += error
                data = padded(texts[i])
                at_bytes = data[best[:, None] * STEP + places + window]
                total = net.bias[:, None] + sum(net.table[k, at_bytes[k], np.arange(FILTERS)[:, None]] for k in range(WIDTH))
                back = (total > 0) * (error * net.weights / (2 * STEP))[:, None]
                grads[1] += back.sum(axis=1)
                cells = (window * 256 + at_bytes) * FILTERS + np.arange(FILTERS)[:, None]
                flat = np.bincount(cells.ravel(), np.broadcast_to(back, at_bytes.shape).ravel(), WIDTH * 256 * FILTERS)
                grads[0] += flat.reshape(net.table.shape)
            optimizer.step(grads)
    net.offset = float(offset[0])
    return net


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    limit: int = TRAIN_LIMIT, longest: int = TRAIN_BYTES,
) -> ByteNet:
    """Train on the labelled documents: ``limit`` texts at most, none longer than ``longest`` bytes.

    Twice as many labels are drawn as texts are used, so that too long texts leave enough others.
    """
    drawn = (
        labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label")).dropna().dropDuplicates(["_id"])
        .orderBy(F.xxhash64("_id"), "_id").limit(2 * limit)
    )
    rows = (
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).where(F.octet_length("_text") <= longest)
        .join(F.broadcast(drawn), "_id").orderBy(F.xxhash64("_id"), "_id", "_text").limit(limit).select("_text", "_label").collect()
    )
    return train([r[0].encode("utf-8", "surrogatepass") for r in rows], np.array([r[1] for r in rows], np.float64))


def quality_score(net: ByteNet, text: Column) -> Column:
    """Probability that a text has label 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([net.score(t) for t in texts], dtype="float64")

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Documents set aside from training: a fifth, by checksum of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model that has not seen the held-out labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    net = fit_quality_model(docs, labels)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(net, F.col("text")).alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= KEEP_AT, 1).otherwise(0)
    )
