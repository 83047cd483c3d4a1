"""Document quality by a small convolutional network over bytes, in numpy.

Learned filters respond to every run of ``WIDTH`` bytes. Within chunks of
``2 * HALF`` bytes, each overlapping the next by half, only the strongest
response of each filter counts; the chunks of the whole document are averaged,
and a weighted sum of the averages gives one probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.frames import sample_per_value, unused

WIDTH = 4
HALF = 128
FILTERS = 16
# Bytes scored at a time, a multiple of HALF: bounds the memory a long text needs.
PIECE = 512 * HALF
# A document's quality counts as good from this score on.
GOOD = 0.3


class ByteNet:
    """The network: a response per filter, place in the run and byte value, then one weight per filter."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.table = rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        # One weight more than filters: for the filled share of a chunk, below 1 in short texts only.
        self.weights = rng.normal(0, 0.1, FILTERS + 1).astype(np.float32)
        self.base = np.zeros(1, np.float32)

    def _half_maxima(self, data: np.ndarray, runs: int) -> np.ndarray:
        """The strongest response of each filter in each half chunk of the first ``runs`` runs."""
        halves = -(-runs // HALF)
        out = np.full((halves * HALF, FILTERS), -np.inf, np.float32)
        out[:runs] = np.take(self.table[0], data[:runs], axis=0, mode="clip")
        for j in range(1, WIDTH):
            out[:runs] += np.take(self.table[j], data[j:j + runs], axis=0, mode="clip")
        while len(out) > halves:
            pairs = out.reshape(-1, 2, FILTERS)
            out = np.maximum(pairs[:, 0], pairs[:, 1])
        return out

    def score(self, text: bytes | None) -> float:
        """The probability that a whole UTF-8 text is good."""
        data = np.frombuffer(text or b"", np.uint8).astype(np.intp)
        length = len(data)
        data = np.pad(data, (0, max(0, WIDTH - length)))
        runs = len(data) - WIDTH + 1
        halves = np.concatenate([
            self._half_maxima(data[at:at + PIECE + WIDTH - 1], min(PIECE, runs - at)) for at in range(0, runs, PIECE)
        ])
        chunks = np.maximum(halves[1:], halves[:-1]) if len(halves) > 1 else halves
        pooled = np.maximum(chunks + self.bias, 0).mean(axis=0)
        filled = min(1.0, length / (2 * HALF))
        logit = float(pooled @ self.weights[:-1] + filled * self.weights[-1] + self.base[0])
        return 1 / (1 + np.exp(-logit))

    def fit(self, texts: Sequence[bytes], good: Sequence[int], steps: int = 500, batch: int = 64, seed: int = 0) -> None:
        """Learn from labelled texts, four chunks of each at a time; some are cut short to learn short texts."""
        rng = np.random.default_rng(seed)
        good = np.asarray(good, np.float32)
        size, each = 2 * HALF, 4
        params = [self.table, self.bias, self.weights, self.base]
        means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        for step in range(1, steps + 1 if texts else 1):
            chosen = rng.choice(len(texts), min(batch, len(texts)), replace=False)
            data = np.zeros((len(chosen), each, size + WIDTH - 1), np.intp)
            runs = np.ones((len(chosen), each), np.int64)
            filled = np.zeros((len(chosen), each), np.float32)
            for i, doc in enumerate(chosen):
                text = np.frombuffer(texts[doc], np.uint8)
                most = int(rng.integers(8, size)) if rng.random() < 0.25 else size + WIDTH - 1
                for k in range(each):
                    start = int(rng.integers(0, max(1, len(text) - most + 1)))
                    part = text[start:start + most]
                    data[i, k, :len(part)] = part
                    runs[i, k] = max(1, len(part) - WIDTH + 1)
                    filled[i, k] = min(1.0, len(part) / size)
            rate = 0.03 * (1 - step / steps) + 0.002
            for p, g, m, s in zip(params, self._gradients(data, runs, filled, good[chosen]), means, squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)).astype(np.float32)

    def _gradients(self, data, runs, filled, good) -> list[np.ndarray]:
        docs, each, size = data.shape[0], data.shape[1], 2 * HALF
        response = sum(np.take(self.table[j], data[:, :, j:j + size], axis=0) for j in range(WIDTH))
        response[np.arange(size) >= runs[:, :, None]] = -np.inf
        where = response.argmax(axis=2)
        peak = np.take_along_axis(response, where[:, :, None, :], 2)[:, :, 0, :] + self.bias
        inputs = np.concatenate([np.maximum(peak, 0), filled[:, :, None]], axis=2).mean(axis=1)
        error = ((1 / (1 + np.exp(-(inputs @ self.weights + self.base))) - good) / docs).astype(np.float32)
        back = error[:, None, None] * self.weights[:-1] / each * (peak > 0)
        table = np.zeros_like(self.table)
        doc, chunk = np.arange(docs)[:, None, None], np.arange(each)[None, :, None]
        for j in range(WIDTH):
            np.add.at(table[j], (data[doc, chunk, where + j], np.arange(FILTERS)), back)
        return [table, back.sum(axis=(0, 1)), inputs.T @ error, error.sum(keepdims=True)]


def learn_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    texts: int = 700, max_chars: int = 20_000,
) -> ByteNet:
    """A network fitted to about ``texts`` to twice as many labelled texts of each label, 0 and 1.

    Of a sampled text, ``max_chars`` characters are learned from. Labels
    other than 0 and 1 and texts without a label are left out. Without any
    labelled text the network is untrained.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("good"))
    sample = F.broadcast(sample_per_value(known, "good", "doc_id", texts))  # a few thousand ids at most
    rows = (
        docs.select(F.col(id_col).alias("doc_id"), F.substring(text_col, 1, max_chars).alias("text"))
        .join(sample, "doc_id")
        .toPandas()
        .sort_values(["doc_id", "good"])
    )
    net = ByteNet()
    net.fit([(t or "").encode() for t in rows["text"]], rows["good"].tolist())
    return net


def _scores(net: ByteNet):
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([net.score(t) for t in batch], dtype="float64")

    return F.pandas_udf(scored, "double")


def score_quality(docs: DataFrame, net: ByteNet, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, score (0 to 1, higher is better), predicted (1 from ``GOOD`` on).

    Null and empty texts get the score of a text without any byte.
    """
    score = _scores(net)(F.col(text_col).cast("binary"))
    return docs.select(F.col(id_col).alias("doc_id"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int")
    )


def keep_good(docs: DataFrame, net: ByteNet, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``GOOD`` or more, all columns unchanged."""
    score = unused(docs, "score")
    return docs.withColumn(score, _scores(net)(F.col(text_col).cast("binary"))).where(F.col(score) >= GOOD).drop(score)
