"""Training sequences without padding or mixed documents, by powers of two.

The ids of a document are cut into pieces whose lengths are powers of two: as many
of the longest length as fit, then one for each binary digit of what is left. Every
piece is a sequence of its own. Sequences of equal length lie in one folder, so a
batch drawn from it needs no padding, and no sequence holds two documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Sequence
from tokenizers.pre_tokenizers import WhitespaceSplit

from tagatlas.llm.encoding import as_bytes, byte_names, once_per_worker
from tagatlas.llm.rows import read_texts, read_vocabulary, sliced
from tagatlas.session import new_run_dir

LONGEST = 4096
END_ID = 2
_MARK = "\x00"  # stands between words that are encoded in one call
_AT_ONCE = 20_000
# Lower-case letters up to U+00FF as UTF-8, then marks that never join a letter.
_PLAIN_WORD = re.compile(rb"((?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+)([!#$%&*,.:;?]*)")


def piece_lengths(n_tokens: int, longest: int = LONGEST) -> list[int]:
    """Descending powers of two, ``longest`` at most, that add up to ``n_tokens``."""
    rest = n_tokens % longest
    return [longest] * (n_tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


class WordEncoder:
    """Ids of texts under a lower-casing vocabulary that drops white space, so that each word can be encoded alone.

    Words seen before are looked up; all new words of some texts are encoded in a
    few calls. Most words are plain letters with or without a punctuation mark: their
    letters go to the merges directly, and the mark is looked up. At most ``max_words``
    words are kept from one call to the next.
    """

    def __init__(self, vocabulary: bytes, max_words: int = 800_000):
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.letters = Tokenizer.from_buffer(vocabulary)
        self.letters.normalizer = Sequence([])
        self.letters.pre_tokenizer = WhitespaceSplit()
        self.names = {byte: name for byte, name in byte_names().items() if byte != 0x20}
        suffix = self.tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.mark = self._encode(self.tokenizer, _MARK)[0]
        self.known: dict[bytes, bytes] = {b"": b""}
        self.max_words = max_words

    def _encode(self, tokenizer: Tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _keep(self, words: list[bytes], ids: np.ndarray, stops: np.ndarray, gap: int) -> None:
        """Note the ids of words, each of which ends before its stop; ``gap`` ids lie between two words."""
        data, start = ids.tobytes(), 0
        for word, stop in zip(words, (stops * 4).tolist(), strict=True):
            self.known[word] = data[start:stop]
            start = stop + gap * 4

    def _learn(self, words: list[bytes]) -> None:
        plain = {w: m.groups() for w in words if (m := _PLAIN_WORD.fullmatch(w))}
        stems = list({stem for stem, _ in plain.values()}.difference(self.known))
        for at in range(0, len(stems), _AT_ONCE):
            part = stems[at:at + _AT_ONCE]
            ids = self._encode(self.letters, b" ".join(part).decode("latin-1").translate(self.names))
            self._keep(part, ids, np.flatnonzero(self.ends_word[ids]) + 1, 0)
        others = {mark for _, mark in plain.values()}.union(w for w in words if w not in plain).difference(self.known)
        alone = [w for w in others if _MARK.encode() in w]
        joined = list(others.difference(alone))
        for at in range(0, len(joined), _AT_ONCE):
            part = joined[at:at + _AT_ONCE]
            ids = self._encode(self.tokenizer, f" {_MARK} ".encode().join([*part, b""]).decode())
            self._keep(part, ids, np.flatnonzero(ids == self.mark), 1)
        for word in alone:
            self.known[word] = self._encode(self.tokenizer, word.decode()).tobytes()
        for word, (stem, mark) in plain.items():
            self.known[word] = self.known[stem] + self.known[mark]

    def ids(self, texts: list[str]) -> list[bytes]:
        """Per text its ids as little-endian 32-bit numbers."""
        data = [t.encode() for t in texts]
        # Lower case now makes more words equal, but would also turn some text into special tokens.
        words = [(d if b"<|" in d else d.lower()).split() for d in data]
        if len(self.known) > self.max_words:
            self.known = {b"": b""}
        self._learn(list(set().union(*words).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


def write_sequences(docs: DataFrame, vocabulary: bytes, path: str, *, end_id: int = END_ID,
                    longest: int = LONGEST) -> None:
    """Encode all texts and write their pieces to ``path``, one folder ``length=N`` for each length.

    Columns: sequence_id (unique in the folder, not gapless), doc_id, start (ids of
    the document before the piece), doc_tokens, and ids as little-endian 32-bit
    numbers. ``end_id`` follows every document, so an empty or null text gives one
    sequence of one id. ``vocabulary`` is the content of a tokenizers JSON file of
    byte-level BPE that lowers case, drops white space and marks word ends. Repeated rows are packed again.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, got {longest}")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    key = ("packing", hashlib.sha256(vocabulary).hexdigest())
    end = as_bytes([end_id])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_worker(key, lambda: WordEncoder(shared.value))
        for batch in batches:
            for rows in sliced(batch):
                encoded = [ids + end for ids in encoder.ids([t or "" for t in rows.column(1).to_pylist()])]
                lengths = [piece_lengths(len(ids) // 4, longest) for ids in encoded]
                row = np.repeat(np.arange(len(encoded)), [len(x) for x in lengths])
                length = np.concatenate([np.array(x, np.int64) for x in lengths])
                tokens = np.array([len(ids) // 4 for ids in encoded], np.int64)
                # Pieces follow each other, and all ids stand in one buffer.
                bounds = np.concatenate(([0], np.cumsum(length)))
                before = np.cumsum(tokens) - tokens
                ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row),
                                                       [None, pa.py_buffer(bounds * 4), pa.py_buffer(b"".join(encoded))])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column(0).take(pa.array(row)), "start": bounds[:-1] - before[row],
                    "doc_tokens": tokens[row], "length": length, "ids": ids.cast(pa.binary())})

    (docs.select(F.col("doc_id").cast("bigint"), "text")
     .mapInArrow(cut, "doc_id bigint, start bigint, doc_tokens bigint, length bigint, ids binary")
     .select(F.monotonically_increasing_id().alias("sequence_id"), "*")
     .write.partitionBy("length").parquet(path))


def read_sequences(spark: SparkSession, path: str, length: int | None = None) -> DataFrame:
    """The sequences of a folder, or only those of one length: sequence_id, doc_id, start, doc_tokens, ids, length."""
    schema = "sequence_id bigint, doc_id bigint, start bigint, doc_tokens bigint, ids binary, length bigint"
    found = spark.read.schema(schema).parquet(path)
    return found if length is None else found.where(F.col("length") == length)


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document under the lower-casing 49k vocabulary in the folder TOKENIZER_DIR, then list the pieces.

    The sequences go to a new folder under the cluster's shared one and stay there.
    """
    path = new_run_dir(spark, "sequences")
    write_sequences(read_texts(spark, tables_dir), read_vocabulary(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return read_sequences(spark, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("bigint").alias("offset"))
