"""Phrases whose words stand together more often than their parts suggest, found with stripes.

A stripe belongs to one word, its prefix, and counts every continuation of it: no
further word, the next word, the next two. Tasks build stripes from their texts,
and stripes of one prefix are merged by adding them element by element. A merged
stripe tells how often the prefix occurs, how often each phrase that begins with
it does, and the most frequent longer phrase around a shorter one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagatlas.llm.rows import read_texts, sliced
from tagatlas.session import new_run_dir

BREAKS = b".,;:!?\n\x0b\x0c\r"  # phrases do not reach across these
GAPS = b" \t"
SLICE_TEXTS, CHUNK_WORDS = 500, 250_000  # what a task splits, and builds stripes from, at once
# The stripes of the words used most are cut into parts, so that no task gets such a stripe whole.
BUSY_WORDS, BUSY_PARTS = 256, 64
SAMPLE_SHARE = 0.01
RANK_BUCKETS = 64

_KIND = np.zeros(256, np.uint8)
_KIND[list(GAPS)], _KIND[list(BREAKS)] = 1, 2
_NOTHING = pa.scalar("", pa.large_string())
_STRIPE = "lang string, word string, part int, outline string, n binary"


def _find_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of all texts, the piece each stands in, and the number of its text."""
    ended = pc.binary_join_element_wise(pc.ascii_lower(pc.fill_null(texts, "")), "", "\n").cast(pa.large_string())
    offsets = np.frombuffer(ended.buffers()[1], np.int64, len(ended) + 1, ended.offset * 8)
    data = np.frombuffer(ended.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    kind = _KIND[data]
    inside = np.concatenate(([False], kind == 0, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    bounds = np.concatenate(([0], np.cumsum(stops - starts)))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[inside[1:-1]]))
    return (words, np.searchsorted(np.flatnonzero(kind == 2), starts),
            np.searchsorted(offsets[1:] - offsets[0], starts, side="right"))


def _stripes(words: pa.Array, piece: np.ndarray, lang: np.ndarray, langs: pa.Array, first: int, max_words: int,
             busy: dict[str, int]) -> pa.RecordBatch:
    """The stripes of the phrases that begin at the first ``first`` words.

    A stripe lists its continuations as an outline, one line for each: a word that
    follows the one above is indented by one space more. The first line is empty and
    stands for the prefix alone.
    """
    coded = words.dictionary_encode()
    spelled, word = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    size, names = len(spelled), spelled.to_pylist()
    at = np.arange(first)
    prefix, group, n = np.unique(lang[:first] * size + word[:first], return_inverse=True, return_counts=True)
    lines, counts, above = [pa.array([""] * len(prefix), pa.large_string())], [n], [[]]
    parts = np.zeros(len(prefix), np.int64)
    level_parts = [parts]
    for length in range(2, max_words + 1):
        last = at + length - 1
        fits = last < len(word)
        fits[fits] = piece[at[fits]] == piece[last[fits]]
        at, last, group = at[fits], last[fits], group[fits]
        codes, group, n = np.unique(group * size + word[last], return_inverse=True, return_counts=True)
        before, added = codes // size, codes % size
        following = spelled.take(pa.array(added))
        if length == 2:
            split = np.fromiter((busy.get(w, 1) for w in names), np.int64, size)[prefix % size][before]
            hashes = np.fromiter((zlib.crc32(w.encode()) for w in names), np.int64, size)
            level_parts.append(hashes[added] % split)
        else:
            following = pc.binary_join_element_wise(pa.scalar(" " * (length - 2), pa.large_string()), following, _NOTHING)
            level_parts.append(level_parts[-1][before])
        lines.append(following)
        counts.append(n)
        above.append([line[before] for line in above[-1]] + [before])
    # Every level is in order, so the place of a line follows from what stands before it on each level.
    places = [np.arange(len(n)) + sum(line + 1 for line in own)
              + sum(np.searchsorted(deeper[level], np.arange(len(n))) for deeper in above[level + 1:])
              for level, (n, own) in enumerate(zip(counts, above))]
    order = np.empty(sum(map(len, counts)), np.int64)
    order[np.concatenate(places)] = np.arange(len(order))
    owner = np.concatenate([own[0] if own else np.arange(len(prefix)) for own in above])
    key = (owner * BUSY_PARTS + np.concatenate(level_parts))[order]
    if busy:
        by_part = np.argsort(key, kind="stable")
        order, key = order[by_part], key[by_part]
    heads = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else key
    bounds = np.append(heads, len(key)).astype(np.int32)
    outline = pa.chunked_array(lines).combine_chunks().cast(pa.string()).take(pa.array(order))
    n = np.concatenate(counts)[order].astype("<u4")
    whose = prefix[key[heads] // BUSY_PARTS]
    return pa.RecordBatch.from_pydict({
        "lang": langs.take(pa.array(whose // size)), "word": spelled.take(pa.array(whose % size)).cast(pa.string()),
        "part": pa.array(key[heads] % BUSY_PARTS, pa.int32()),
        "outline": pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), outline), "\n"),
        "n": pa.BinaryArray.from_buffers(pa.binary(), len(heads), [None, pa.py_buffer(bounds * 4), pa.py_buffer(n)])})


def _read_outlines(stripes: pa.RecordBatch, max_words: int) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Of every line of every stripe: the stripe's row, the continuation in full, and its count."""
    lists = pc.split_pattern(stripes.column(3), "\n")
    row, following = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists)
    depth = np.zeros(len(following), np.int64)
    for spaces in range(1, max_words - 1):
        depth += pc.starts_with(following, " " * spaces).to_numpy(zero_copy_only=False)
    place = np.arange(len(following))
    for level in range(1, max_words - 1):
        inner = np.flatnonzero(depth == level)
        parent = np.maximum.accumulate(np.where(depth == level - 1, place, 0))[inner]
        full = pc.binary_join_element_wise(following.take(pa.array(parent)), pc.ascii_ltrim(following.take(pa.array(inner)), " "), " ")
        following = pc.replace_with_mask(following, pa.array(depth == level), full)
    return row, following, np.frombuffer(b"".join(stripes.column(4).to_pylist()), "<u4").astype(np.int64)


def _add_up(batches: Iterator[pa.RecordBatch], min_count: int, max_words: int) -> Iterator[pa.RecordBatch]:
    """Merge stripes, which arrive ordered by prefix and part, and give the continuations that are frequent.

    The merged stripe at the end of a batch is kept, since the next batch may go on with it.
    """
    def frequent(heads: pa.Table, merged: pa.Table) -> pa.RecordBatch:
        lone = pc.equal(merged["next"], "")  # a language's number of words stands in such a row
        merged = merged.filter(pc.or_(pc.greater_equal(merged["n_sum"], min_count), lone))
        found = heads.take(merged["key"])
        return pa.RecordBatch.from_pydict({name: column.combine_chunks() for name, column in (
            ("lang", found["lang"]), ("word", found["word"]), ("next", merged["next"]), ("n", merged["n_sum"]))})

    head = rest = None
    for batch in filter(len, batches):
        heads = pa.Table.from_batches([batch.select(["lang", "word", "part"])])
        row, following, n = _read_outlines(batch, max_words)
        if rest is not None:
            heads = pa.concat_tables([head, heads])
            row = np.concatenate((np.zeros(len(rest), np.int64), row + 1))
            following = pa.chunked_array([*rest["next"].chunks, following])
            n = np.concatenate((rest["n_sum"].to_numpy(), n))
        other = np.zeros(len(heads), bool)
        for column in heads.columns:
            other[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy()
        key = np.cumsum(other)
        heads = heads.take(pa.array(np.flatnonzero(other | (np.arange(len(heads)) == 0))))
        merged = pa.table({"key": key[row], "next": following, "n": n}).group_by(["key", "next"]).aggregate([("n", "sum")])
        going_on = pc.equal(merged["key"], len(heads) - 1)
        yield frequent(heads, merged.filter(pc.invert(going_on)))
        head, rest = heads[-1:], merged.filter(going_on)
    if rest is not None:
        yield frequent(head, rest.set_column(rest.column_names.index("key"), "key", pa.array(np.zeros(len(rest), np.int64))))


def busy_words(docs: DataFrame) -> list[str]:
    """The words used most in a sample of the texts: a hint for cutting stripes, which changes no count."""
    words = F.explode(F.split(F.lower("text"), r"[ \t.,;:!?\n\x0B\f\r]+")).alias("word")
    counts = docs.sample(SAMPLE_SHARE, seed=1).select(words).where("word <> ''").groupBy("word").count()
    return [r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(BUSY_WORDS).collect()]


def phrase_counts(docs: DataFrame, min_count: int, max_words: int = 3) -> DataFrame:
    """``lang, word, next, n``: each word, and each phrase as its first word and the rest, found ``min_count`` times.

    A null ``lang`` counts as 'und', a null text as empty. ``next`` is '' for the word
    alone. The row whose ``word`` is '' as well holds the language's number of words.
    """
    busy = dict.fromkeys(busy_words(docs), BUSY_PARTS)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in sliced(whole, SLICE_TEXTS)):
            words, piece, text = _find_words(batch.column(1))
            coded = batch.column(0).dictionary_encode()
            langs, lang = coded.dictionary, coded.indices.to_numpy()[text].astype(np.int64)
            totals = np.bincount(lang, minlength=len(langs)).astype("<u4")
            yield pa.RecordBatch.from_pydict({
                "lang": langs, "word": pa.array([""] * len(langs)), "part": pa.array([0] * len(langs), pa.int32()),
                "outline": pa.array([""] * len(langs)), "n": pa.array([t.tobytes() for t in totals])})
            for start in range(0, len(words), CHUNK_WORDS):
                # The last phrases of a chunk reach into the words after it.
                seen = slice(start, start + CHUNK_WORDS + max_words - 1)
                yield _stripes(words[seen], piece[seen], lang[seen], langs, min(CHUNK_WORDS, len(words) - start),
                               max_words, busy)

    stripes = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(build, _STRIPE)
    return (stripes.repartition("lang", "word", "part").sortWithinPartitions("lang", "word", "part")
            .mapInArrow(lambda batches: _add_up(batches, min_count, max_words),
                        "lang string, word string, next string, n bigint")
            .where((F.col("n") >= min_count) | (F.col("word") == "")))


def mine_phrases(docs: DataFrame, *, min_count: int = 10, max_words: int = 3, subsumed_percent: int = 50,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase of 2 to ``max_words`` words is a candidate if it occurs ``a`` >=
    ``min_count`` times within pieces between punctuation marks or line ends. Its
    weakest cut into two parts, which occur ``l`` and ``r`` times, gives its score,
    floor(10^6 a^2 / (l r)); of equal cuts the first counts. A candidate is dropped
    if a longer one around it occurs at least ``subsumed_percent`` percent as often.
    Order: score, then ``a``, both descending, then the phrase. ``n`` is the
    language's number of words. Without candidates the result is empty.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "phrase-counts")
    phrase_counts(docs, min_count, max_words).write.parquet(path)
    counts = spark.read.parquet(path)
    phrase = F.when(F.col("next") == "", F.col("word")).otherwise(F.concat_ws(" ", "word", "next"))
    known = counts.where("word <> ''").select("lang", phrase.alias("phrase"), "n")
    totals = counts.where("word = ''").groupBy("lang").agg(F.sum("n").alias("n"))
    candidates = (known.where(F.instr("phrase", " ") > 0)
                  .select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words")))
    size = F.size("words")

    def span(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", span(F.lit(1), F.col("k")).alias("left"),
                       span(F.col("k") + 1, size - F.col("k")).alias("right"))
    left = known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    whole = "cast({} as decimal(15,0))"  # products of such numbers stay exact
    score = F.expr(f"({whole.format('a')} * {whole.format('a')} * 1000000) div ({whole.format('l')} * {whole.format('r')})")
    scored = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    longer = candidates.where(size > 2).select("lang", "a", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("m"))
    longer = longer.select("lang", "a", "words", "m", F.explode(F.sequence(F.lit(1), size - F.col("m") + 1)).alias("at"))
    around = (longer.groupBy("lang", span(F.col("at"), F.col("m")).alias("phrase")).agg(F.max("a").alias("around")))
    kept = (scored.join(around, ["lang", "phrase"], "left")
            .where(F.coalesce(F.col("around"), F.lit(0)) * 100 < F.col("a") * subsumed_percent)
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Ranking within buckets first leaves few rows for the ranking of a whole language.
    bucket = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_BUCKETS))).orderBy(*order)
    short = kept.withColumn("rank", F.row_number().over(bucket)).where(F.col("rank") <= top)
    ranked = short.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    return (ranked.where(F.col("rank") <= top).join(F.broadcast(totals), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def phrases_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of each language in ``documents``."""
    return mine_phrases(read_texts(spark, tables_dir).select("lang", "text"))
