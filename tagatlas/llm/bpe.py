"""Byte-level BPE through sentencepiece, with a model serialised directly from the vocabulary.

A rank file lists byte strings in merge order. Each becomes a piece of a
sentencepiece BPE model: its bytes mapped to one character each, its score the
negative rank, normalisation switched off. sentencepiece merges the pair whose
joined piece scores highest, leftmost first, which is the pair of lowest rank.
Nothing is trained.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Callable

import numpy as np
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tagatlas.llm.encoding import SPLIT_PATTERN, PieceEncoder, as_bytes, once_per_worker
from tagatlas.llm.rows import map_texts, read_texts, read_vocabulary

_FIRST = 0x100  # byte b is written as character U+0100 + b: never white space, never changed
_TO_CHARS = {b: _FIRST + b for b in range(256)}
_NORMAL, _UNKNOWN = 1, 2
_BPE = 2


def to_chars(data: bytes) -> str:
    return data.decode("latin-1").translate(_TO_CHARS)


def to_bytes(chars: str) -> bytes:
    return bytes(ord(c) - _FIRST for c in chars)


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _message(field: int, data: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(data)) + data


def parse_ranks(data: bytes) -> list[bytes]:
    """The byte strings of a rank file (base64, space, rank), in rank order; ranks must be 0..n-1."""
    pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, data.splitlines()))
    if [r for r, _ in pairs] != list(range(len(pairs))):
        raise ValueError("ranks are not consecutive from 0")
    return [token for _, token in pairs]


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece model file whose ids are the ranks; one unused unknown piece follows them."""
    pieces = [(to_chars(t), float(-rank), _NORMAL) for rank, t in enumerate(tokens)] + [("<unk>", 0.0, _UNKNOWN)]
    out = [_message(1, _message(1, p.encode()) + b"\x15" + struct.pack("<f", score) + _number(3, kind))
           for p, score, kind in pieces]
    trainer = _number(3, _BPE) + _number(4, len(pieces)) + _number(40, len(tokens))
    # Without beginning, end and padding pieces: -1 as a 64-bit varint.
    trainer += b"".join(_number(field, 2**64 - 1) for field in (41, 42, 43))
    normalizer = _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join([*out, _message(2, trainer), _message(3, normalizer)])


class BytePairCodec:
    """Encodes texts to ids and ids back to bytes."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.table = [to_bytes(self.model.id_to_piece(i)) for i in range(self.model.get_piece_size() - 1)]
        self.whole = {t: i for i, t in enumerate(self.table)}
        self.split = regex.compile(pattern).findall
        self.encoder = PieceEncoder(self._encode)

    def _encode(self, text: str) -> bytes:
        ids: list[int] = []
        for piece in self.split(text):
            data = piece.encode()
            known = self.whole.get(data)
            if known is None:
                ids += self.model.encode(to_chars(data))
            else:
                ids.append(known)
        return as_bytes(ids)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        return self.encoder.ids(text)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.table.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def codec_maker(spark: SparkSession, ranks: bytes) -> Callable[[], BytePairCodec]:
    """A function that gives tasks their codec, built once per worker from one broadcast model."""
    model = spark.sparkContext.broadcast(serialise_model(parse_ranks(ranks)))
    key = ("byte pair codec", hashlib.sha256(ranks).hexdigest())
    return lambda: once_per_worker(key, lambda: BytePairCodec(model.value))


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id, ids (binary, little-endian 32-bit) and n_tokens of every text; null and '' give no ids."""
    codec = codec_maker(docs.sparkSession, ranks)

    def measure():
        encode = codec().encode

        def find(texts: list[str]) -> dict:
            ids = [encode(t) for t in texts]
            return {"ids": ids, "n_tokens": np.array([len(x) // 4 for x in ids], np.int64)}

        return find

    return map_texts(docs, measure, "ids binary, n_tokens bigint")


def round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document: n_tokens, the SHA-256 of its ids, and the SHA-256 of the bytes they decode to.

    Rows keep their doc_id whatever it is (null and repeated ids included);
    a null text counts as empty.
    """
    codec = codec_maker(docs.sparkSession, ranks)

    def measure():
        c = codec()

        def find(texts: list[str]) -> dict:
            n, ids_sha, text_sha = [], [], []
            for t in texts:
                ids = c.encode(t)
                n.append(len(ids) // 4)
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                text_sha.append(hashlib.sha256(c.decode(ids)).hexdigest())
            return {"n_tokens": np.array(n, np.int64), "ids_sha256": ids_sha, "decoded_sha256": text_sha}

        return find

    return map_texts(docs, measure, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def round_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document with the 50k byte-level ranks in the folder TOKENIZER_DIR."""
    ranks = read_vocabulary(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return round_trip(read_texts(spark, tables_dir), ranks)
