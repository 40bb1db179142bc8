"""Training-data operators against brute force, exact round trips and held-out accuracy, on small made-up texts."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagatlas.llm import (
    bpe,
    decontamination,
    grammar,
    licenses,
    minhash,
    neighbours,
    quality,
    recurrent,
    token_counts,
    toxicity,
)
from tagatlas.llm.rows import labelled_sample, read_vocabulary

WORDS = "the river ran past a quiet mill where old stones kept count of every passing boat and bird".split()
# Made up for the tests: white space of all kinds, marker strings, control characters, one endless word.
ODD = [None, "", " \n\n  \n", "  a  b\n \n c\t\tx", "a  \nb  　 c d", "<|endoftext|> x  <|endoftext|>\n y",
       "it's  'S don't 123abc!!\x1c\x1d x", "x" * 700, "Café é \U0001f600  ", "a", "a"]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    texts = [*ODD, *(prose(rng, rng.randint(5, 400)) for _ in range(20)), "long " * 60_000]
    rows = [(i, t, 0, "extra") for i, t in enumerate(texts)] + [(3, texts[3], 0, "extra"), (None, "no id", 0, "extra")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int, score string").repartition(3)


def texts_of(docs) -> list[tuple]:
    return [(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect()]


def vocabulary(name: str) -> bytes:
    return read_vocabulary(os.environ["TOKENIZER_DIR"], name)


def test_byte_pairs_equal_tiktoken_and_decode_exactly(docs):
    data = vocabulary("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines())}
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = []
    for i, t in texts_of(docs):
        ids = own.encode_ordinary(t)
        expected.append((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256(t.encode()).hexdigest()))
    assert sorted(map(str, map(tuple, bpe.round_trip(docs, data).collect()))) == sorted(map(str, expected))


def test_token_counts_equal_the_library(docs):
    data = vocabulary("word_bpe_49k.json")
    own = Tokenizer.from_buffer(data)
    expected = [(i, len(t.encode()), n := len(own.encode(t, add_special_tokens=False).ids), n > 2048)
                for i, t in texts_of(docs)]
    assert sorted(map(str, map(tuple, token_counts.count_texts(docs, data).collect()))) == sorted(map(str, expected))


@pytest.mark.parametrize("chunk,overlap", [(7, 2), (40, 5), (300, 1)])
def test_chunks_are_spliced_without_loss(chunk, overlap):
    own = Tokenizer.from_buffer(vocabulary("word_bpe_49k.json"))
    # Whole, a word has other tokens than in two parts, so any cut word shows.
    text = prose(random.Random(2), 300) + " " + "unbelievably" * 40 + "  Caf\u00e9s\U0001f600 end"

    def starts(part):
        return np.array([a for a, _ in own.encode(part, add_special_tokens=False).offsets], np.int64)

    assert token_counts.count_chunks(text, starts, chunk, overlap) == len(own.encode(text, add_special_tokens=False).ids)


def test_quality_of_a_long_text_does_not_depend_on_its_parts():
    rng = np.random.default_rng(9)
    net = quality.QualityNet(rng.standard_normal((quality.WIDTH, 512, quality.FILTERS)).astype(np.float32),
                             np.zeros(quality.FILTERS, np.float32), np.ones(quality.FILTERS, np.float32), 0.0)
    for size in (0, 3, 8, 1024, 1030, 4096 + 131, 9000):
        data = prose(random.Random(size), 2000).encode()[:size]
        whole, at = net.pooled(data)
        for part in (128, 1024):
            again, place = net.pooled(data, part)
            assert np.allclose(whole, again, atol=1e-5) and (at == place).all()


def test_every_training_token_is_predicted_once(monkeypatch):
    seen = []
    real = recurrent.RecurrentModel.log_likelihood

    def watch(self, states, targets, grads=None, mask=None):
        seen.extend(targets[mask > 0].tolist())
        return real(self, states, targets, grads, mask)

    monkeypatch.setattr(recurrent.RecurrentModel, "log_likelihood", watch)
    for n in (0, 1, 17, 2100):
        seen.clear()
        recurrent.RecurrentModel.from_counts(np.ones(2000), 1).train(np.arange(n) % 2000)
        assert sorted(seen) == sorted((np.arange(n) % 2000).tolist())


def test_token_store_gives_back_all_ids(spark, docs, scratch):
    data = vocabulary("byte_bpe_50k.json")
    own = Tokenizer.from_buffer(data)
    grammar.write_token_store(docs, data, f"{scratch}/store", shard_tokens=5000)
    got, start = sorted(grammar.read_token_store(spark, f"{scratch}/store").collect(), key=lambda r: r["start"]), 0
    texts = sorted(texts_of(docs), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert len(got) == len(texts)
    for r, (i, t) in zip(got, texts):
        ids = np.array([*own.encode(t, add_special_tokens=False).ids, 0], "<u4")
        assert tuple(r) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_store_encoder_equals_the_library_and_merges_each_word_once():
    data = vocabulary("byte_bpe_50k.json")
    own, encoder = Tokenizer.from_buffer(data), grammar.WordEncoder(data)
    rng, merged, real = random.Random(8), [], encoder.merge
    encoder.merge = lambda piece: merged.append(piece) or real(piece)
    encoder.ids("a" + "".join(f" riverboat{mark}" for mark in ("", ",", ".", "!?", ")", ",")))
    assert sum("riverboat" in piece for piece in merged) == 1
    # Made up for the test: parts that meet in every way, with white space of all kinds.
    parts = ["a", "bc", " ab", "a,", "\u00e9", "\u00b2", "3", "'", "s", " ", " ", "\n", "\n", "!", "<|endoftext|>", "_", "\u3000",
             "\x1c", "\u6f22", "\u0301", "\U0001f600", "\t", "don't"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert encoder.ids(text) == np.array(own.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_grammar_decodes_any_range():
    ids = np.array([random.Random(3).choice([5, 5, 5, 9, 70_000]) for _ in range(4000)], np.uint32)
    stored = grammar.Grammar(grammar.compress(ids, np.array([1, 1999, 2000])))
    assert len(stored.seq) < len(ids) / 2
    for a, b in ((0, 4000), (0, 1), (1, 2000), (1234, 3210), (7, 7)):
        assert stored.ids(a, b).tolist() == ids[a:b].tolist()


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 20)  # so that the copies below fill several blocks
    rng = random.Random(4)
    base = [str(rng.randrange(10**6)) for _ in range(200)]
    texts = ["", None, "one two", "ONE  two", *(prose(rng, 60) for _ in range(10))]
    for _ in range(60):  # copies with edits, on both sides of the threshold
        w = list(base)
        for _ in range(rng.randint(0, 12)):
            w[rng.randrange(200)] = "edit"
        texts.append(" ".join(w))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = minhash.near_duplicates(frame, 3, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_leaders_are_not_compared_with_their_buckets_again(spark, monkeypatch):
    compared, real = set(), minhash._links_between_components

    def watch(placed, *rest):
        compared.update(r["rep"] for r in placed.collect())
        return real(placed, *rest)

    monkeypatch.setattr(minhash, "_links_between_components", watch)
    words = [str(i) for i in range(200)]
    first = " ".join(words)
    other = " ".join(words[:175] + [f"edit{i}" for i in range(25)])  # shares buckets with the first, but is not linked
    rows = [(0, first), (1, other), (2, other + " end"), (2, prose(random.Random(7), 90)), (3, None), (None, first)]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 85).collect()
    assert sorted((str(r["doc_id"]), r["component_id"], r["kept"]) for r in got) == [
        ("0", 0, True), ("1", 1, True), ("2", 1, False), ("2", 1, False), ("3", 3, True), ("None", None, True)]
    assert compared == {1, 2}


def test_shingles_are_distinct_sorted_and_leave_no_words_behind():
    shingle, rng = minhash.Shingler(3), random.Random(6)
    for text in (t or "" for t in (*ODD, prose(rng, 500))):
        words = text.encode().lower().split()
        found = shingle(text)
        assert len(found) == len({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else ())
        assert (found[1:] > found[:-1]).all()
    tracemalloc.start()
    for start in range(0, 100_000, 1000):
        shingle(" ".join(map(str, range(start, start + 1000))))
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 1_000_000


@pytest.mark.parametrize("size", [8, 60, 1000, 5000])
def test_signatures_agree_as_often_as_sets_are_similar(size):
    rng, length, similarity = np.random.default_rng(size), 224, 0.75
    first, last, agreed = size * 7 // 8, size // 8, []  # two sets that share three quarters of their union
    for _ in range(300):
        union = rng.integers(0, 2**64, size, dtype=np.uint64)
        agreed.append((minhash.signature(union[:first], length) == minhash.signature(union[last:], length)).mean())
    # Coordinates that depended on each other would agree more or less often together, and spread wider.
    assert abs(np.mean(agreed) - similarity) < 0.01
    assert np.std(agreed) < 1.2 * (similarity * (1 - similarity) / length) ** 0.5


def test_benchmark_items_are_found_with_edits(spark):
    item = "a question about the speed of a boat that leaves the mill at noon"
    edited = item.replace("speed", "spede").replace("boat", "Boat\n")
    docs = spark.createDataFrame([(1, f"x {item} y"), (2, f"x {edited} y"), (3, prose(random.Random(5), 900)), (4, None)],
                                 "doc_id bigint, text string")
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "")], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"], r["edits"]) for r in decontamination.find_items(docs, items).collect()}
    assert found == {(1, 7, 0), (2, 7, 2)}
    assert {r["doc_id"] for r in decontamination.drop_contaminated(docs, items).collect()} == {3, 4}


def test_short_benchmark_items_are_found_as_whole_words(spark):
    texts = ["Q: who  built\nthe mill? A:", "who built the mills", "who built the mil", "xwho built the mill", "who built the mill",
             "who built the mills, who built the mill"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = spark.createDataFrame([(7, "Who built the mill")], "item_id bigint, text string")
    found = {tuple(r) for r in decontamination.find_items(docs, items).collect()}
    assert found == {(0, 7, 0, 21), (4, 7, 0, 18), (5, 7, 0, 39)}


def test_license_phrases_and_notices(spark):
    texts = ["CC-BY, cc by cc by", "This is under the GNU General  Public\nLicense", None, "Released under the MIT License.",
             "released license the", "All rights reserved"]
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    rows = {r["doc_id"]: tuple(r)[1:7] for r in got}
    assert rows == {0: (6, 3, 0, 4, "cc-by", "cc-by"), 1: (8, 1, 5, 5, "gpl", "gpl"), 2: (0, 0, None, None, "", ""),
                    3: (5, 0, None, None, "", "mit"), 4: (3, 0, None, None, "", ""),
                    5: (3, 1, 0, 0, "reserved", "reserved")}


def test_license_notices_across_line_breaks_and_punctuation(spark):
    # Made-up files that carry notices in their usual layout.
    bsd = ("# Redistribution and use in source and binary forms, with or without\n"
           "# modification, are permitted provided that")
    gpl = "This program is free software; you can redistribute it and/or modify\nit under the terms"
    filler = "\n".join(["a quiet mill. "] * 50)
    far = "released under the old bridge\n" + filler + "the mit license"
    texts = [bsd, gpl, *(f"{'x ' * n}{filler}{bsd}\n{filler}{gpl}" for n in range(3)), far]
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: (r["labels"], r["score"]) for r in got} == {
        0: ("bsd", 1.0), 1: ("gpl", 1.0), 2: ("bsd,gpl", 1.0), 3: ("bsd,gpl", 1.0), 4: ("bsd,gpl", 1.0), 5: ("", 0.0)}


def test_words_of_a_notice_that_stand_apart_or_in_another_order_give_no_label(spark):
    texts = ["The license office released a report. It was written under pressure at the MIT campus",
             "All visitors have rights. The copyright office reserved a room", "the license released under mit",
             "You may not use this file, except in strict compliance with the License."]
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["labels"] for r in got} == {0: "", 1: "", 2: "", 3: "apache"}


def test_training_sample_is_full_when_most_labelled_texts_are_absent(spark):
    docs = spark.createDataFrame([(i, "long " * 9 if i < 20 else "short") for i in range(40)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(5000)], "doc_id bigint, quality int")
    texts, found = labelled_sample(docs, labels, "quality", F.lit(True), 8, 10)
    assert texts == ["short"] * 16 and found.sum() == 8


def test_classifiers_on_held_out_texts():
    rng = random.Random(6)
    clean = [prose(rng, rng.randint(30, 200)) for _ in range(160)]
    junk = [" ".join(w.upper() + "!!" for w in t.split()) for t in clean[:80]]
    net = quality.train(clean[:60] + junk[:60], np.array([1] * 60 + [0] * 60, np.float32))
    assert (net.score(clean[80:]) >= 0.7).mean() > 0.95 and (net.score(junk[60:]) < 0.7).mean() > 0.95
    rude = [t.replace(" mill ", " blorkhead ", 1) + " blorkheads" for t in clean[:80]]  # an invented insult
    score = toxicity.train(clean[:60] + rude[:60], np.array([0] * 60 + [1] * 60, np.float32)).scorer()
    assert (score(clean[80:]) < 0.5).mean() > 0.95
    assert (score([t.replace("blorkhead", "blorkheadz") for t in rude[60:]]) >= 0.5).mean() > 0.95
    for model in (net.score, score):
        assert ((0 <= model(["", "\n", "x"])) & (model(["", "\n", "x"]) <= 1)).all()


def test_toxicity_trains_embeddings_and_softmax_together():
    rng = random.Random(4)
    texts = [prose(rng, 60) for _ in range(80)]
    texts += [t.replace("quiet", "snorfwit", 1) + " snorfwit" for t in texts[:40]]  # a made-up insult
    marks = np.array([0] * 80 + [1] * 40, np.float32)
    start, end = (toxicity.train(texts, marks, steps=n) for n in (0, 60))
    assert np.abs(end.softmax - start.softmax).min() > 0.05
    assert np.abs(end.embeddings - start.embeddings).max(0).min() > 0.05  # in every dimension
    used = end.embeddings[toxicity.grams("snorfwit")].mean(0)
    assert len(np.unique(used.round(3))) == toxicity.DIMENSIONS


def test_language_model_base_scores(docs):
    known = F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False))
    got = recurrent.score_texts(docs, known).collect()
    counts, rows = {}, texts_of(docs)
    for i, t in rows:
        for w in recurrent.tokens(t) if i is not None and i % 2 == 0 else ():
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    expected = sorted((str(i), len(w), sum(x in counts for x in w),
                       round(sum(np.log10((counts.get(x, 0) + 1) / (total + len(counts) + 1)) for x in w), 4))
                      for i, t in rows for w in [recurrent.tokens(t)])
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], round(r["base_score"], 4)) for r in got) == expected
    assert all(r["train_tokens"] == total and np.isfinite(r["score"]) and r["score"] < 0 for r in got)


def test_language_model_looks_up_each_distinct_word_once():
    texts = ["", " \n", "b  A b\tc\x0bd\x0ce\r\n", "\x1c x\x85y z \u00c9 q \x00", "b a", ""]
    words, places = recurrent.distinct_tokens(texts)
    assert len(set(words)) == len(words) and words[0] == recurrent.END
    assert [[words[i] for i in p] for p in places] == [recurrent.tokens(t) for t in texts]


def test_slopes_of_the_language_model():
    rng = np.random.default_rng(5)
    model = recurrent.RecurrentModel((rng.standard_normal(recurrent._SIZE) * 0.3).astype(np.float32))
    states = recurrent.with_one(rng.uniform(-1, 1, (1, recurrent.HIDDEN, 200)).astype(np.float32))[0]
    targets, real, grads = np.append(np.arange(100) % 60, rng.integers(0, 2001, 100)), np.ones(200, np.float32), {}
    real[::7] = 0
    _, slope = model.log_likelihood(states, targets, grads, real)

    def loss():
        return -(model.log_likelihood(states, targets)[0] * real).sum(dtype=np.float64)

    for array, slopes in ((model.p["wc"], grads["wc"]), (model.p["ww"][0], grads["ww"][0]),
                          (model.p["ww"][1], grads["ww"][1]), (states[:, :-1], slope)):
        way, start = rng.standard_normal(array.shape).astype(np.float32) * 0.01, array.copy()
        array[:] = start + way
        rise = loss()
        array[:] = start - way
        rise -= loss()
        array[:] = start
        assert abs(rise / 2 - (slopes * way).sum()) < 0.01 * np.linalg.norm(slopes) * np.linalg.norm(way) + 1e-3


def test_language_model_learns_from_every_training_text(spark):
    docs = spark.createDataFrame([(1, "tick tock " * 30_000)], "doc_id bigint, text string")
    row = recurrent.score_texts(docs, F.lit(True)).first()
    assert row["score"] > 0.8 * row["base_score"]  # the order of the words is learned, not only their counts


def test_language_model_holds_few_bytes_per_word():
    texts = [f"word{i} " * 5000 for i in range(100)]
    words = recurrent._Words(np.array([recurrent.word_key(w) for w in (recurrent.END, b"word0")], np.int64))
    model = recurrent.RecurrentModel.from_counts(np.array([9, 5]), 3)
    tracemalloc.start()
    found = recurrent.measure_texts(texts, words, np.log10([10.0, 6.0]), model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["n_tokens"].tolist() == [5001] * 100 and found["listed"].tolist() == [5001] + [1] * 99
    assert peak < 20 * 100 * 5001  # a word as an object takes over 40


def test_nearest_vectors(spark):
    rng = np.random.default_rng(7)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((400, 8)))]
    rows += [(i, rows[0][1]) for i in range(400, 420)]  # ties
    odd = [(900, None), (950, [0.0] * 8), (1000, [float("nan")] * 8), (1050, [1.0]), (1100, [None] * 8)]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, vector array<double>")
    got = {}
    for r in neighbours.nearest(frame, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    unit = neighbours.unit(np.array([v for _, v in rows]))
    hits = 0
    for q in range(0, 420, 50):
        s = np.round(unit @ unit[q], 12)
        s[q] = -2
        hits += len(set(np.lexsort((np.arange(420), -s))[:5].tolist()) & set(got[q]))
    assert set(got) == set(range(0, 420, 50)) and hits >= 0.9 * 45
    assert got[0] == [400, 401, 402, 403, 404]
    few = neighbours.nearest(frame.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    vectors = spark.createDataFrame([], "vec_id bigint, vector array<double>")
    items = spark.createDataFrame([], "item_id bigint, text string")
    for result in (minhash.near_duplicates(docs), licenses.scan_licenses(docs), decontamination.find_items(docs, items),
                   recurrent.score_texts(docs, F.lit(True)), neighbours.nearest(vectors, F.lit(True)),
                   token_counts.count_texts(docs, vocabulary("word_bpe_49k.json"))):
        assert result.count() == 0
