"""Document quality from a small byte-level convolutional network, written in numpy.

Every byte of a text is a symbol, doubled by whether its surroundings repeat
what stood shortly before. Learned filters slide over all symbols; their
rectified responses are averaged in overlapping chunks that cover the whole
text, the highest chunk of each filter is kept, and a logistic layer combines
these maxima into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.llm.rows import filter_by_text, hash_fold, labelled_sample, map_texts, read_texts

WIDTH, STRIDE = 8, 4  # bytes under a filter, and from one position to the next
CHUNK, STEP = 64, 32  # filter positions in a chunk, and from one chunk to the next
FILTERS = 12
REACH = 48  # a repetition counts when it starts at most so many bytes earlier
ROWS_PER_CLASS = 500
MAX_TRAINING_CHARS = 20_000
KEEP_FROM = 0.7
_PART = 1 << 20  # bytes of a text handled at once; a multiple of STEP * STRIDE


def symbols(data: bytes) -> np.ndarray:
    """Byte values, plus 256 where the next four bytes also stood up to ``REACH`` bytes before."""
    b = np.frombuffer(data, np.uint8)
    out = b.astype(np.uint16)
    if len(b) > 4:
        four = b[:-3].astype(np.uint32) | b[1:-2].astype(np.uint32) << 8 | b[2:-1].astype(np.uint32) << 16 | (
            b[3:].astype(np.uint32) << 24)
        again = np.zeros(len(four), bool)
        for lag in range(1, min(REACH, len(four) - 1) + 1):
            again[lag:] |= four[lag:] == four[:-lag]
        out[:len(four)] += again.astype(np.uint16) * 256
    return out


@dataclass
class QualityNet:
    filters: np.ndarray  # (WIDTH, 512, FILTERS): the weight of each symbol at each place under a filter
    bias: np.ndarray
    combine: np.ndarray
    offset: float

    def responses(self, sym: np.ndarray) -> np.ndarray:
        n = (len(sym) - WIDTH) // STRIDE + 1
        total = np.repeat(self.bias[None], n, 0)
        for j in range(WIDTH):
            total += self.filters[j].take(sym[j:j + (n - 1) * STRIDE + 1:STRIDE], axis=0)
        return np.maximum(total, 0, out=total)

    def step_sums(self, data: bytes, part: int = _PART) -> np.ndarray:
        """Summed responses of every ``STEP`` filter positions, computed ``part`` bytes at a time.

        Each part sees the bytes around it that its symbols depend on, so its size leaves no trace.
        """
        positions, sums = (len(data) - WIDTH) // STRIDE + 1, []
        for first in range(0, positions, part // STRIDE):
            n, start = min(part // STRIDE, positions - first), first * STRIDE
            before, size = min(start, REACH), (n - 1) * STRIDE + WIDTH
            sym = symbols(data[start - before:start + size + 3])[before:before + size]
            sums.append(np.add.reduceat(self.responses(sym), np.arange(0, n, STEP), axis=0))
        return np.concatenate(sums)

    def pooled(self, data: bytes, part: int = _PART) -> tuple[np.ndarray, np.ndarray]:
        """The highest chunk mean of each filter over the whole text, and the chunk where it stands."""
        data = data.ljust(WIDTH, b" ")
        sums, positions = self.step_sums(data, part), (len(data) - WIDTH) // STRIDE + 1
        sizes = np.diff(np.append(np.arange(0, positions, STEP), positions))[:, None]
        if len(sums) > 1:
            sums, sizes = sums[:-1] + sums[1:], sizes[:-1] + sizes[1:]
        means = sums / sizes
        top = means.argmax(0)
        return means[top, np.arange(FILTERS)].astype(np.float32), top * STEP

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability of good quality of each text."""
        x = np.array([self.pooled(t.encode())[0] for t in texts], np.float32).reshape(-1, FILTERS)
        return 1 / (1 + np.exp(-np.clip(x @ self.combine + self.offset, -30, 30).astype(np.float64)))


def train(texts: list[str], good: np.ndarray, epochs: int = 3, rate: float = 0.02, seed: int = 7) -> QualityNet:
    """Fit by stochastic gradient descent (Adam); without both classes the score is their common label."""
    rng = np.random.default_rng(seed)
    net = QualityNet((rng.standard_normal((WIDTH, 512, FILTERS)) * 0.05).astype(np.float32),
                     np.full(FILTERS, 0.1, np.float32), np.full(FILTERS, -0.5, np.float32), 1.0)
    net.combine[::3] = 0.5
    if len(set(good.tolist())) < 2:
        net.combine[:] = 0
        net.offset = 4.0 if not len(good) or good[0] else -4.0
        return net
    data = [t.encode() for t in texts]
    weight = np.where(good == 1, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    params = [net.filters, net.bias, net.combine, np.array([net.offset], np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(data)), max(1, len(data) // 32)):
            grads = [np.zeros_like(p) for p in params]
            for i in batch:
                pooled, where = net.pooled(data[i])
                p = 1 / (1 + np.exp(-np.clip(pooled @ net.combine + params[3][0], -30, 30)))
                slope = (p - good[i]) * weight[i] / len(batch)
                grads[2] += slope * pooled
                grads[3] += slope
                sym = symbols(data[i].ljust(WIDTH, b" "))
                r_all = (len(sym) - WIDTH) // STRIDE + 1
                for f in range(FILTERS):  # only the chunk that won sends a gradient back
                    at = np.arange(where[f], min(where[f] + CHUNK, r_all)) * STRIDE
                    under = [sym[at + j] for j in range(WIDTH)]
                    live = sum(net.filters[j, s, f] for j, s in enumerate(under)) + net.bias[f] > 0
                    back = slope * net.combine[f] / max(1, len(at))
                    grads[1][f] += back * live.sum()
                    for j, s in enumerate(under):
                        grads[0][j, :, f] += back * np.bincount(s[live], minlength=512)
            step += 1
            for p, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    net.offset = float(params[3][0])
    return net


def fit(docs: DataFrame, labels: DataFrame, training: Column, rows_per_class: int = ROWS_PER_CLASS) -> QualityNet:
    """Train on a bounded sample of the labelled texts that ``training`` admits."""
    return train(*labelled_sample(docs, labels, "quality", training, rows_per_class, MAX_TRAINING_CHARS))


def score_texts(docs: DataFrame, net: QualityNet, threshold: float = KEEP_FROM) -> DataFrame:
    """Per document: score (0 to 1, higher is better quality) and predicted (1 from ``threshold`` on).

    Null and empty texts get a score like any other; every row is returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def find(texts: list[str]) -> dict:
        score = shared.value.score(texts)
        return {"score": score, "predicted": (score >= threshold).astype(np.int32)}

    return map_texts(docs, lambda: find, "score double, predicted int")


def keep_good(docs: DataFrame, net: QualityNet, threshold: float = KEEP_FROM) -> DataFrame:
    """The documents that reach ``threshold``, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(net)
    return filter_by_text(docs, lambda: lambda texts: shared.value.score(texts) >= threshold)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; fold 2 of 4 by id is held out from learning, to measure accuracy on."""
    docs, labels = read_texts(spark, tables_dir), read_texts(spark, tables_dir, "labels")
    net = fit(docs, labels, hash_fold("doc_id", 4) != 2)
    return score_texts(docs, net).withColumn("held_out", F.coalesce(hash_fold("doc_id", 4) == 2, F.lit(False)))
