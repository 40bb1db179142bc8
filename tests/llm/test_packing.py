"""Packed sequences against the tokenizers library, on small made-up texts."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tagatlas.llm.packing import LONGEST, piece_lengths, read_sequences, write_sequences
from tagatlas.llm.rows import read_vocabulary

# Made up for the tests: marker strings, control characters, odd white space, an endless word.
ODD = [None, "", " \n\t ", "A<|endoftext|>b <|startoftext|>", "x\x00y \x00 z", "é ́a ÉTÉ", "c d\u0085e\x1cf",
       "don't CAN'T 'LL 123,456!!", "İΣ ΣΣ", "q" * 3000, "\U0001f600" * 9, "same text", "same text",
       "Straße, été. ÉTÉ! ÿ; naïve?! œuvre, a÷b, c×d. don't. <|ENDOFTEXT|> <|EndOfText|>", "<|ENDOFTEXT|>. The END."]


@pytest.fixture(scope="module")
def vocabulary() -> bytes:
    return read_vocabulary(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_piece_lengths_are_the_binary_digits():
    assert piece_lengths(2 * LONGEST + 13) == [LONGEST, LONGEST, 8, 4, 1]
    assert piece_lengths(LONGEST) == [LONGEST]
    assert piece_lengths(7, longest=2) == [2, 2, 2, 1]


def test_pieces_give_back_every_document(spark, scratch, vocabulary):
    rng = random.Random(2)
    texts = [*ODD, *(" ".join(str(rng.random()) for _ in range(rng.randint(1, 300))) for _ in range(20)), "long one " * 30_000]
    rows = [(i, t, 5, "extra") for i, t in enumerate(texts)] + [(None, "no id", 5, "extra")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, length int, ids string").repartition(3)
    write_sequences(docs, vocabulary, f"{scratch}/seq")
    found = read_sequences(spark, f"{scratch}/seq").collect()
    tokenizer = Tokenizer.from_buffer(vocabulary)
    pieces = defaultdict(list)
    for r in found:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= LONGEST and r["length"].bit_count() == 1
        pieces[r["doc_id"]].append((r["start"], r["doc_tokens"], ids))
    assert len({r["sequence_id"] for r in found}) == len(found)
    assert pieces.keys() == {r[0] for r in rows}
    for doc_id, text, *_ in rows:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        got = []
        for start, total, ids in sorted(pieces[doc_id]):
            assert (start, total) == (len(got), len(want))
            got += ids
        assert got == want
    only = read_sequences(spark, f"{scratch}/seq", 64)
    assert {r["length"] for r in only.collect()} == {64}


def test_repeated_rows_are_packed_again_and_empty_tables_give_nothing(spark, scratch, vocabulary):
    rows = [(1, "a b c")] * 2
    write_sequences(spark.createDataFrame(rows, "doc_id bigint, text string"), vocabulary, f"{scratch}/twice")
    assert read_sequences(spark, f"{scratch}/twice").count() == 2
    with pytest.raises(ValueError):
        write_sequences(spark.createDataFrame(rows, "doc_id bigint, text string"), vocabulary, f"{scratch}/x", longest=100)
    write_sequences(spark.createDataFrame([], "doc_id bigint, text string"), vocabulary, f"{scratch}/none")
    assert read_sequences(spark, f"{scratch}/none").count() == 0
