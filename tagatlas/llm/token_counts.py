"""Exact token counts of whole texts, huge ones in overlapping chunks.

In texts of ordinary size each different word is encoded once, and the count is the
sum over the words. A huge text is encoded chunk by chunk. Neighbouring chunks overlap, and
are spliced at a token start that both encodings found and that white space precedes:
the vocabulary drops white space and never joins words across it, so the tokens
on either side of such a place do not depend on each other. Where an overlap
holds no such place it is widened until one is found or the document ends.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tagatlas.llm.encoding import once_per_worker
from tagatlas.llm.rows import map_texts, read_texts, read_vocabulary

CHUNK, OVERLAP = 1 << 16, 1 << 10  # in characters
TOKEN_LIMIT = 2048

_SPACE = " \t\n\v\f\r"


class WordCounter(dict):
    """Tokens per word, each different word encoded once; holds at most ``max_words`` words."""

    def __init__(self, encode: Callable[[str], int], max_words: int = 800_000):
        self.encode = encode
        self.max_words = max_words

    def __missing__(self, word: bytes) -> int:
        n = self.encode(word.decode(errors="replace"))
        if len(word) <= 64:
            if len(self) >= self.max_words:
                self.clear()
            self[word] = n
        return n


def count_chunks(text: str, starts: Callable[[str], np.ndarray], chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of a text encoded in overlapping chunks; ``starts`` gives where each token of a string starts."""
    total, start, end = 0, 0, min(chunk, len(text))
    tokens = starts(text[:end])
    while end < len(text):
        width = overlap
        while True:
            again, stop = max(start, end - width), min(len(text), end + max(chunk, width))
            after = again + starts(text[again:stop])
            # Where a chunk begins, a word may be cut, so only later places prove anything.
            common = np.intersect1d(tokens[tokens > start], after[after > again])
            splice = next((p for p in common[::-1].tolist() if text[p - 1] in _SPACE), None)
            if splice is not None or again == start:
                break
            width *= 2
        # Without a common place one word fills the chunk, and the longer encoding from start replaces it.
        splice = start if splice is None else splice
        total += int((tokens < splice).sum())
        tokens, start, end = after[after >= splice], splice, stop
    return total + len(tokens)


def count_texts(docs: DataFrame, vocabulary: bytes, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per document: n_bytes (UTF-8), n_tokens without added special tokens, and whether they exceed ``limit``.

    ``vocabulary`` is the content of a tokenizers JSON file whose pre-tokenizer
    drops white space. A null text counts as empty; every row is returned,
    whatever its doc_id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    key = ("token counts", hashlib.sha256(vocabulary).hexdigest())

    def build() -> tuple[WordCounter, Callable[[str], np.ndarray]]:
        tokenizer = Tokenizer.from_buffer(shared.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def starts(part: str) -> np.ndarray:
            return np.array([a for a, _ in tokenizer.encode(part, add_special_tokens=False).offsets], np.int64)

        return WordCounter(lambda word: len(tokenizer.encode(word, add_special_tokens=False).ids)), starts

    def measure():
        count, starts = once_per_worker(key, build)

        def find(texts: list[str]) -> dict:
            data = [t.encode() for t in texts]
            n = np.array([count_chunks(t, starts) if len(t) > CHUNK else sum(map(count.__getitem__, d.split()))
                          for t, d in zip(texts, data)], np.int64)
            return {"n_bytes": np.array([len(d) for d in data], np.int64), "n_tokens": n, "over_limit": n > limit}

        return find

    return map_texts(docs, measure, "n_bytes bigint, n_tokens bigint, over_limit boolean")


def token_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document under the lower-casing 49k vocabulary in the folder TOKENIZER_DIR."""
    return count_texts(read_texts(spark, tables_dir), read_vocabulary(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
