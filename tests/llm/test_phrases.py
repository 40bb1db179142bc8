"""Phrases against a plain count over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tagatlas.llm import phrases
from tagatlas.llm.phrases import mine_phrases

SCHEMA = "doc_id bigint, text string, lang string, n int, word string"
COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain(rows, min_count: int, max_words: int = 3, top: int = 2000) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang if lang is not None else "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = [w for w in re.split("[ \t]", piece) if w]
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        around = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    around[p[i:i + size]] = max(around[p[i:i + size]], a)
        best = []
        for p, a in candidates.items():
            if 100 * around[p] < 50 * a:
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                     for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
                for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["red", "Red", "fox", "fox,", "ran", "é", "É", "a", "b\tb", "end.", "c d", "x\n", "|", " "]
    texts = [" ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randint(1, 80))) for _ in range(60)]
    texts += [None, "", " \t\n", "a" * 5000, "hot pair " * 3000, "no break at all here " * 400, texts[0], texts[0]]
    return [(i if i % 7 else None, t, rng.choice(["en", "fr", None, ""]), 1, "extra") for i, t in enumerate(texts)]


@pytest.mark.parametrize("max_words", [2, 3, 4])
def test_phrases_equal_a_plain_count(spark, rows, max_words):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = mine_phrases(docs, min_count=4, max_words=max_words)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect())) == plain(rows, 4, max_words)


def test_stripes_cut_into_parts_and_chunks_add_up_alike(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(phrases, "BUSY_WORDS", 3)
    docs = spark.createDataFrame(rows, SCHEMA)
    assert len(phrases.busy_words(docs)) == 3
    assert sorted(map(tuple, mine_phrases(docs, min_count=4, top=5).collect())) == plain(rows, 4, top=5)


def test_chunks_of_a_batch_share_their_border_words():
    import numpy as np
    import pyarrow as pa

    words, piece, text = phrases._find_words(pa.array(["a b c a b c a. b c", None, "A b"]))
    found = Counter()
    for start in range(0, len(words), 2):
        seen = slice(start, start + 4)
        part = phrases._stripes(words[seen], piece[seen], np.zeros(len(words[seen]), np.int64), pa.array(["en"]),
                                min(2, len(words) - start), 3, {})
        row, following, n = phrases._read_outlines(part, 3)
        for i, follows, count in zip(row, following.to_pylist(), n):
            found[part["word"][i].as_py(), follows] += count
    assert found == Counter({("a", ""): 4, ("b", ""): 4, ("c", ""): 3, ("a", "b"): 3, ("b", "c"): 3, ("c", "a"): 2,
                             ("a", "b c"): 2, ("b", "c a"): 2, ("c", "a b"): 1})


def test_without_texts_or_candidates_there_are_no_rows(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []
    assert mine_phrases(spark.createDataFrame([(1, "a b", "en", 1, "")], SCHEMA)).collect() == []
