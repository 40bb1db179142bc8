"""Token ids stored as Re-Pair grammars, one per shard, with random access to each document.

A shard holds the ids of consecutive documents. Frequent neighbouring pairs are
repeatedly replaced by new symbols; what stays is the list of rules, the length
each symbol expands to, and a short sequence of symbols. Each round replaces all
pairs that are frequent at that moment, so a shard takes a handful of passes
rather than one per rule. No rule spans two documents.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagatlas.llm.encoding import SPLIT_PATTERN, as_bytes, byte_names, once_per_worker, text_parts
from tagatlas.llm.rows import read_texts, read_vocabulary, sliced
from tagatlas.session import new_run_dir

MAGIC = b"RPG1"
SHARD_TOKENS = 1 << 20
ROUNDS = 5
MIN_COUNT = 8  # a rule costs two symbols and a length, so rarer pairs do not pay
_SLOTS = 18  # bits of the table that finds the rule of a pair
# A single space before a word always belongs to the word, whatever stands before it.
_BEFORE_WORD = re.compile(r".(?= \S)", re.DOTALL)


def _frequent_pairs(codes: np.ndarray, room: int) -> np.ndarray:
    """The pairs worth a rule, most frequent first, at most ``room``."""
    ordered = np.sort(codes)
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    counts = np.diff(np.append(starts, len(ordered)))
    often = np.flatnonzero(counts >= MIN_COUNT)
    best = often[np.argsort(-counts[often], kind="stable")[:room]]
    return ordered[starts[best]]


def _slot(codes: np.ndarray) -> np.ndarray:
    """A multiplicative hash of each pair to ``_SLOTS`` bits."""
    kind = codes.dtype.type
    return (codes * kind(0x9E3779B97F4A7C15 >> (64 - codes.itemsize * 8))) >> kind(codes.itemsize * 8 - _SLOTS)


def compress(ids: np.ndarray, lengths: np.ndarray) -> bytes:
    """The grammar of a shard: ids of documents of the given lengths, one after another."""
    alphabet = np.flatnonzero(np.bincount(ids))
    place = np.zeros(int(alphabet[-1]) + 1, np.uint32)
    place[alphabet] = np.arange(len(alphabet))
    wide = len(alphabet) > 60_000  # else symbols fit 16 bits and pairs 32
    symbol, code, bits = (np.uint32, np.uint64, 32) if wide else (np.uint16, np.uint32, 16)
    limit = len(alphabet) + (1 << 20) if wide else 1 << 16
    seq = place.astype(symbol)[ids]
    ends = np.cumsum(lengths)[:-1] - 1  # where a document's last symbol stands: no rule joins it to the next
    rules, n_symbols = [np.empty(0, code)], len(alphabet)
    for left in range(ROUNDS, 0, -1):
        if len(seq) < 2:
            break
        codes = (seq[:-1].astype(code) << code(bits)) | seq[1:]
        pairs = _frequent_pairs(codes, (limit - n_symbols) // left)
        if not len(pairs):
            break
        slots = _slot(pairs)
        pairs = pairs[np.sort(np.unique(slots, return_index=True)[1])]  # one pair per slot; others wait a round
        slots = _slot(pairs)
        pair_at = np.full(1 << _SLOTS, pairs[0], code)  # an empty slot holds a pair that hashes elsewhere
        rule_at = np.zeros(1 << _SLOTS, symbol)
        pair_at[slots], rule_at[slots] = pairs, np.arange(n_symbols, n_symbols + len(pairs))
        hit = pair_at[_slot(codes)] == codes
        hit[ends] = False
        at = np.flatnonzero(hit)
        # Of hits that overlap in a run, every second one counts.
        first = np.concatenate(([True], np.diff(at) > 1)) if len(at) else np.empty(0, bool)
        at = at[(at - np.maximum.accumulate(np.where(first, at, 0))) % 2 == 0]
        seq[at] = rule_at[_slot(codes[at])]
        keep = np.ones(len(seq), bool)
        keep[at + 1] = False
        ends = np.cumsum(keep)[ends] - 1
        seq = seq[keep]
        rules.append(pairs)
        n_symbols += len(pairs)
    pairs = np.concatenate(rules)
    first, second = (pairs >> code(bits)).astype(symbol), (pairs & code((1 << bits) - 1)).astype(symbol)
    spans = np.ones(n_symbols, np.uint32)
    done = len(alphabet)
    for group in rules:  # the rules of a round only use symbols of earlier rounds
        part = slice(done - len(alphabet), done - len(alphabet) + len(group))
        spans[done:done + len(group)] = spans[first[part]] + spans[second[part]]
        done += len(group)
    head = struct.pack("<4sBIII", MAGIC, bits, len(alphabet), len(pairs), len(seq))
    return b"".join([head, alphabet.astype("<u4").tobytes(), spans[len(alphabet):].astype("<u4").tobytes(),
                     *(a.astype(f"<u{bits // 8}").tobytes() for a in (first, second, seq))])


class Grammar:
    """Reads a shard's grammar; any range of its ids can be decoded without the rest."""

    def __init__(self, data: bytes):
        magic, bits, n_ids, n_rules, n_seq = struct.unpack_from("<4sBIII", data)
        if magic != MAGIC:
            raise ValueError("not a grammar of token ids")
        at = struct.calcsize("<4sBIII")
        parts = []
        for kind, n in (("<u4", n_ids), ("<u4", n_rules), *((f"<u{bits // 8}", n) for n in (n_rules, n_rules, n_seq))):
            parts.append(np.frombuffer(data, kind, n, at))
            at += parts[-1].nbytes
        self.alphabet, spans, self.first, self.second, self.seq = parts
        self.spans = np.concatenate((np.ones(n_ids, np.int64), spans))
        self.ends = np.cumsum(self.spans[self.seq])

    def _expand(self, seq: np.ndarray) -> np.ndarray:
        """A sequence of symbols with all rules applied."""
        n = len(self.alphabet)
        while (rule := seq >= n).any():
            size = 1 + rule
            at = np.cumsum(size)[rule] - 2
            used = seq[rule] - n
            seq = np.repeat(seq, size)
            seq[at], seq[at + 1] = self.first[used], self.second[used]
        return seq

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from offset ``start`` to before ``stop``."""
        if stop <= start:
            return np.empty(0, "<u4")
        a, b = np.searchsorted(self.ends, [start, stop - 1], side="right")
        skipped = int(self.ends[a - 1]) if a else 0
        seq = self.seq[a:b + 1]
        if len(seq) > len(self.spans):  # each symbol is expanded once and then copied to its places
            symbols = self._expand(np.arange(len(self.spans), dtype=seq.dtype))
            sizes = self.spans[seq]
            shifts = (np.cumsum(self.spans) - self.spans)[seq] - (np.cumsum(sizes) - sizes)
            seq = symbols[np.repeat(shifts, sizes) + np.arange(int(sizes.sum()))]
        else:
            seq = self._expand(seq)
        return self.alphabet[seq[start - skipped:stop - skipped]]


class _SpaceRun(Exception):
    pass


class WordEncoder(dict):
    """Ids of texts as the tokenizers library gives them, for a byte-level BPE vocabulary.

    Holds the ids of words that follow a space, at most ``max_words`` of them. Such a
    vocabulary never merges letters with the marks after them, so a word is merged
    once for all marks that follow it.
    """

    def __init__(self, vocabulary: bytes, max_words: int = 800_000):
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.split, self.merge = regex.compile(SPLIT_PATTERN).findall, self.tokenizer.model.tokenize
        self.names = byte_names()
        self.space = chr(self.names[0x20])
        self.line_break = self._merged("\n")
        self.marks: dict[str, bytes] = {}
        self.max_words = max_words

    def _merged(self, piece: str) -> bytes:
        """Ids of one match of the split pattern."""
        return as_bytes([t.id for t in self.merge(piece.encode().decode("latin-1").translate(self.names))])

    def _marks(self, marks: str) -> bytes:
        if len(marks) > 64:
            return self._merged(marks)
        if marks not in self.marks:
            if len(self.marks) >= 10_000:
                self.marks.clear()
            self.marks[marks] = self._merged(marks)
        return self.marks[marks]

    def _alone(self, word: str) -> bytes:
        """Ids of a word that no space precedes."""
        stem = word.rstrip(punctuation)
        if stem.isalpha():
            return self._merged(stem) + (self._marks(word[len(stem):]) if len(stem) < len(word) else b"")
        return b"".join(map(self._merged, self.split(word)))

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(punctuation)
        if stem.isalpha():
            if len(stem) < len(word):
                ids = self[stem] + self._marks(word[len(stem):])
            elif word.isascii():
                ids = as_bytes([t.id for t in self.merge(self.space + word)])
            else:
                ids = self._merged(" " + word)
        elif not word or word[0].isspace():
            raise _SpaceRun
        elif len(lines := word.split()) > 1 or lines[0] != word:  # words around a line break seldom meet again
            if lines == word.split("\n"):
                return self[lines[0]] + b"".join([self.line_break + self._alone(w) for w in lines[1:]])
            return b"".join(map(self._merged, self.split(" " + word)))
        else:
            ids = b"".join(map(self._merged, self.split(" " + word)))
        if len(word) <= 64:
            if len(self) >= self.max_words:
                self.clear()
            self[word] = ids
        return ids

    def _pieces(self, text: str) -> bytes:
        """Ids of a text by the matches of the split pattern, whatever white space it holds."""
        return b"".join([self[p[1:]] if p[0] == " " and not p[1:2].isspace() and len(p) > 1 else self._merged(p)
                         for p in self.split(text)])

    def ids(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        if any(s in text for s in self.special):
            return as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        found = []
        for part in text_parts(text, _BEFORE_WORD):
            first, *words = part.split(" ")
            try:
                found.append(self._pieces(first) + b"".join(map(self.__getitem__, words)))
            except _SpaceRun:
                found.append(self._pieces(part))
        return b"".join(found)


def write_token_store(docs: DataFrame, vocabulary: bytes, path: str, end_id: int = 0,
                      shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode all texts and write their ids to ``path`` in ascending doc_id order.

    Each row of the written table is one shard: the doc_ids and lengths of its
    documents, its offset among the ids of its part, and its grammar. A null
    text counts as empty; ``end_id`` follows every document. Rows with equal ids
    are ordered by text. Parts are ranges of doc_ids, so no task sorts it all.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    key = ("token store", hashlib.sha256(vocabulary).hexdigest())
    end = as_bytes([end_id])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_worker(key, lambda: WordEncoder(shared.value))
        part, offset, doc_ids, data = TaskContext.get().partitionId(), 0, [], []

        def shard() -> pa.RecordBatch:
            lengths = np.array([len(d) // 4 for d in data], np.int64)
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "offset": pa.array([offset], pa.int64()),
                "n_tokens": pa.array([int(lengths.sum())], pa.int64()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": pa.array([lengths], pa.list_(pa.int64())),
                "grammar": [compress(np.frombuffer(b"".join(data), "<u4"), lengths)]})

        held = 0
        for batch in batches:
            for rows in sliced(batch):
                for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                    doc_ids.append(doc_id)
                    data.append(encoder.ids(text or "") + end)
                    held += len(data[-1]) // 4
                    if held >= shard_tokens:
                        yield shard()
                        offset, held, doc_ids, data = offset + held, 0, [], []
        if doc_ids:
            yield shard()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
                      "grammar binary").write.parquet(path))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a store: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    shards = spark.read.parquet(path)
    # One row per part, and there are only as many parts as the writing job had tasks.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("__n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("base"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, lengths, data = (batch.column(i)[row] for i in range(4))
                grammar, lengths = Grammar(data.as_py()), np.array(lengths.as_py(), np.int64)
                stops = np.cumsum(lengths)
                ids = grammar.ids(0, int(stops[-1])).astype("<u4")
                yield pa.RecordBatch.from_pydict({
                    "doc_id": doc_ids.values, "start": stops - lengths + start.as_py(), "n_tokens": lengths,
                    "ids_crc32": pa.array([zlib.crc32(ids[b - n:b]) for b, n in zip(stops, lengths)], pa.int64())})

    return (shards.join(F.broadcast(bases), "part")
            .select((F.col("base") + F.col("offset")).alias("start"), "doc_ids", "lengths", "grammar")
            .mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))


def token_store_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the ids of every document, then list what the store holds.

    The vocabulary is the 50k byte-level one in the folder TOKENIZER_DIR. The
    store goes to a new folder under the cluster's shared one and stays there.
    """
    path = new_run_dir(spark, "token-store")
    write_token_store(read_texts(spark, tables_dir), read_vocabulary(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                      path)
    return read_token_store(spark, path)
