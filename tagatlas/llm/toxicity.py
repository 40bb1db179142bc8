"""Toxicity of whole texts from averaged subword embeddings, trained in numpy.

A word is the bag of its character n-grams, each with an embedding in a hashed
table, so a misspelt or inflected insult shares most vectors with the forms seen
in training. The words of a short block are averaged and a linear softmax over
the two classes scores the block. Embeddings and softmax are trained together from
random values, to which each embedding adds how much more often toxic texts hold its
n-gram: with few labelled texts that start is worth much. A document scores as its
most toxic block, so a single insult in a long text counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.llm.rows import filter_by_text, hash_fold, labelled_sample, map_texts, read_texts

BUCKETS = 1 << 17
DIMENSIONS = 8
SHORTEST, LONGEST = 4, 5  # n-gram lengths in characters, word borders included
BLOCK = 2  # words averaged together
RARE_TEXTS = 5  # n-grams of about as many texts or fewer start low and learn slowly
START_SCALE = 10.0  # how strongly class frequencies count at the start
PRIOR = 3.0  # log-odds by which a block of unknown words counts as clean
ROWS_PER_CLASS = 1000
MAX_TRAINING_CHARS = 20_000
TOXIC_FROM = 0.5
_MAX_WORDS = 800_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def grams(word: str) -> list[int]:
    """Buckets of the n-grams of a word and of the word itself."""
    w = f"<{word}>"
    found = [w[i:i + n] for n in range(SHORTEST, LONGEST + 1) for i in range(len(w) - n + 1)]
    return [crc32(g.encode()) % BUCKETS for g in (*found, w)]


class WordScores(dict):
    """What each word adds to the log-odds of its block; remembers a bounded number of words."""

    def __init__(self, by_gram: np.ndarray):
        self.by_gram = by_gram

    def __missing__(self, word: str) -> float:
        g = grams(word[:_LONG_WORD]) if len(word) <= _LONG_WORD else [
            x for i in range(0, len(word), _LONG_WORD) for x in grams(word[i:i + _LONG_WORD])]
        score = float(self.by_gram[g].mean())
        if len(word) <= _LONG_WORD:
            if len(self) >= _MAX_WORDS:
                self.clear()
            self[word] = score
        return score


_LONG_WORD = 64


@dataclass
class ToxicityModel:
    embeddings: np.ndarray  # (BUCKETS, DIMENSIONS)
    softmax: np.ndarray  # (DIMENSIONS, 2)
    bias: np.ndarray  # (2,)

    def scorer(self):
        """A function from texts to the probability that each is toxic."""
        direction = self.softmax[:, 1] - self.softmax[:, 0]
        words, bias = WordScores(self.embeddings @ direction), float(self.bias[1] - self.bias[0])

        def score(texts: list[str]) -> np.ndarray:
            odds = np.full(len(texts), bias)
            for i, text in enumerate(texts):
                found = np.fromiter(map(words.__getitem__, text.lower().split()), np.float64)
                if len(found):
                    odds[i] += np.pad(found, (0, -len(found) % BLOCK)).reshape(-1, BLOCK).mean(1).max()
            return _sigmoid(odds)

        return score


def train(texts: list[str], toxic: np.ndarray, steps: int = 60, rate: float = 1.0, softmax_rate: float = 0.05,
          seed: int = 5) -> ToxicityModel:
    """Fit embeddings and softmax together; without both classes every text scores as their common label.

    The blocks of a document share its error: evenly at first, then more and
    more by their own score, until the most toxic block carries it.
    """
    rng = np.random.default_rng(seed)
    table = (rng.standard_normal((BUCKETS, DIMENSIONS)) * 0.02).astype(np.float32)
    softmax = rng.standard_normal((DIMENSIONS, 2)).astype(np.float32)
    if len(set(toxic.tolist())) < 2:
        always = len(toxic) and toxic[0]
        return ToxicityModel(table * 0, softmax, np.array([0, 4 if always else -4], np.float32))
    ids: dict[str, int] = {}
    parts: list[np.ndarray] = []
    blocks, owners = [], []
    texts_with = np.zeros((2, BUCKETS))  # clean and toxic texts that hold each n-gram
    for d, text in enumerate(texts):
        words = text.lower().split()
        for w in words:
            if w not in ids:
                ids[w] = len(ids)
                parts.append(np.array(grams(w), np.int32))
        own = np.array([ids[w] for w in words] or [-1], np.int32)
        if words:
            texts_with[int(toxic[d]), np.unique(np.concatenate([parts[i] for i in set(own.tolist())]))] += 1
        blocks.append(np.pad(own, (0, -len(own) % BLOCK), constant_values=-1).reshape(-1, BLOCK))
        owners.append(np.full(len(blocks[-1]), d))
    if not parts:
        parts = [np.zeros(1, np.int32)]
    blocks, owner = np.concatenate(blocks), np.concatenate(owners)
    first = np.searchsorted(owner, np.arange(len(texts)))
    sizes = np.array([len(p) for p in parts], np.float32)
    flat, word_of = np.concatenate(parts), np.repeat(np.arange(len(parts), dtype=np.int32), sizes.astype(int))
    del parts, ids
    starts = np.concatenate(([0], np.cumsum(sizes.astype(int))[:-1]))
    weight = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean())) / len(texts)
    lean = np.log((texts_with[1] + 1) / (toxic.sum() + 2)) - np.log((texts_with[0] + 1) / ((1 - toxic).sum() + 2))
    lean *= texts_with.sum(0) / (texts_with.sum(0) + RARE_TEXTS)
    direction = softmax[:, 1] - softmax[:, 0]
    table += (START_SCALE * lean[:, None] * direction / (direction @ direction)).astype(np.float32)
    seen = np.zeros((BUCKETS, 1), np.float32)
    drift, spread = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)  # running mean and mean square of the softmax gradient
    floor = RARE_TEXTS / (len(texts) * BLOCK * sizes.mean())
    for step in range(steps):
        direction = softmax[:, 1] - softmax[:, 0]
        words = np.append(np.add.reduceat((table @ direction)[flat], starts) / sizes, 0)
        odds = words[blocks].mean(1)
        # A toxic text is explained by its highest blocks; in a clean text every block has to be clean.
        focus = np.exp(np.clip((odds - np.maximum.reduceat(odds, first)[owner]) * (30 * step / steps), -50, 0))
        focus /= np.add.reduceat(focus, first)[owner]
        whole = _sigmoid(np.add.reduceat(focus * odds, first) - PRIOR)[owner] - 1
        error = np.where(toxic[owner] == 1, focus * whole, _sigmoid(odds - PRIOR)) * weight[owner]
        per_word = np.bincount(blocks.ravel() + 1, np.repeat(error / BLOCK, BLOCK), len(words))[1:]
        per_gram = np.bincount(flat, (per_word / sizes)[word_of], BUCKETS).astype(np.float32)[:, None]
        turn = (table * per_gram).sum(0)
        # Steps shrink as a bucket learns; n-grams of fewer than about RARE_TEXTS texts hardly move at all.
        seen += per_gram**2
        left = 1 - step / steps
        table -= rate * left * direction / np.linalg.norm(direction) * (per_gram / (np.sqrt(seen) + floor))
        drift, spread = 0.9 * drift + 0.1 * turn, 0.99 * spread + 0.01 * turn**2
        move = softmax_rate * left * drift / (1 - 0.9**(step + 1)) / (np.sqrt(spread / (1 - 0.99**(step + 1))) + 1e-8)
        softmax += np.stack([move, -move], 1).astype(np.float32)
    # Last the bias: midway between the highest clean and the lowest toxic texts, outliers aside.
    words = np.append(np.add.reduceat((table @ (softmax[:, 1] - softmax[:, 0]))[flat], starts) / sizes, 0)
    highest = np.maximum.reduceat(words[blocks].mean(1), first)
    middle = (np.quantile(highest[toxic == 0], 0.999) + np.quantile(highest[toxic == 1], 0.01)) / 2
    return ToxicityModel(table, softmax, np.array([middle / 2, -middle / 2], np.float32))


def fit(docs: DataFrame, labels: DataFrame, training: Column, rows_per_class: int = ROWS_PER_CLASS) -> ToxicityModel:
    """Train on a bounded sample of the labelled texts that ``training`` admits."""
    return train(*labelled_sample(docs, labels, "toxic", training, rows_per_class, MAX_TRAINING_CHARS))


def score_texts(docs: DataFrame, model: ToxicityModel, threshold: float = TOXIC_FROM) -> DataFrame:
    """Per document: score (0 to 1, higher is more likely toxic) and predicted (1 from ``threshold`` on).

    Null and empty texts get the score of a text without words; every row is returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure():
        score_of = shared.value.scorer()

        def find(texts: list[str]) -> dict:
            score = score_of(texts)
            return {"score": score, "predicted": (score >= threshold).astype(np.int32)}

        return find

    return map_texts(docs, measure, "score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = TOXIC_FROM) -> DataFrame:
    """The documents that stay below ``threshold``, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def accept():
        score = shared.value.scorer()
        return lambda texts: score(texts) < threshold

    return filter_by_text(docs, accept)


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; fold 0 of 5 by id is held out from learning, to measure accuracy on."""
    docs, labels = read_texts(spark, tables_dir), read_texts(spark, tables_dir, "labels")
    model = fit(docs, labels, hash_fold("doc_id", 5) != 0)
    return score_texts(docs, model).withColumn("held_out", F.coalesce(hash_fold("doc_id", 5) == 0, F.lit(False)))
