"""License notices in documents: fixed phrases, and text blocks that contain most of a notice template.

The second part is an exact set-similarity join of text blocks with templates. A
block is a run of consecutive words a little longer than the template, whatever line
breaks and punctuation stand between them, and one starts at each of the template's
words, so no notice is ever cut.
Template words are ordered from rare to frequent in the corpus. A block that holds
at least THRESHOLD of a template's words must hold one of the template's first
few in that order (prefix filter), must have enough template words at all (length
filter), and must still be able to reach the threshold from where the first
common word stands in both orders (positional filter). What passes is verified in full:
the words must also stand in the template's order.
Everything is built from Spark's own expressions, and documents are never shuffled.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.llm.rows import read_texts

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Notices in common use and sentences of license texts, and the label that each gives.
TEMPLATES = {
    "licensed under the apache license version 2 0": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "this program is distributed in the hope that it will be useful but without any warranty": "gpl",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "the above copyright notice and this permission notice shall be included in all copies": "mit",
    "released under the mit license": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "neither the name of the copyright holder nor the names of its contributors may be used": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution license": "cc-by",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "copyright all rights reserved": "reserved",
    "this work is in the public domain": "public-domain",
}
THRESHOLD = 0.9
SLACK = 4  # a block has one word more than its template, and another for every so many words of it

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # everything in ASCII but digits and lower-case letters


def spaced_words(text: Column) -> Column:
    """The words of a text, lower-cased in ASCII, each between single spaces; ' ' if there are none."""
    return F.regexp_replace(F.concat(F.lit(" "), F.translate(text, _UPPER, _LOWER), F.lit(" ")), _BREAKS, " ")


def _count(spaced: Column, part: str) -> Column:
    """How often ``part`` (with its outer spaces) stands in spaced words, neighbours sharing a space included."""
    # Doubling the spaces lets neighbouring occurrences be counted apart.
    doubled, wanted = F.replace(spaced, F.lit(" "), F.lit("  ")), part.replace(" ", "  ")[1:-1]
    return ((F.length(doubled) - F.length(F.replace(doubled, F.lit(wanted), F.lit("")))) / len(wanted)).cast("bigint")


def _starts(spaced: Column, part: str) -> tuple[Column, Column]:
    """Word numbers of the first and the last place of ``part``; null if it is absent."""
    def spaces(before: Column) -> Column:
        return (F.length(before) - F.length(F.replace(before, F.lit(" "), F.lit("")))).cast("bigint")

    first = F.substring_index(spaced, part, 1)
    after_last = F.substring_index(spaced, part, -1)
    last = F.substring(spaced, F.lit(1), F.length(spaced) - F.length(after_last) - len(part))
    present = spaced.contains(part)
    return F.when(present, spaces(first)), F.when(present, spaces(last))


def word_order(docs: DataFrame, templates: dict[str, str]) -> list[str]:
    """The templates' words from rare to frequent, by the number of documents that hold them."""
    words = sorted({w for t in templates for w in t.split()})
    held = F.array_intersect(F.split(spaced_words(F.col("text")), " "), F.array(*map(F.lit, words)))
    counted = docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()  # one row per template word
    often = {r["word"]: r["count"] for r in counted}
    return sorted(words, key=lambda w: (often.get(w, 0), w))


def _prefix(template: str, order: list[str], threshold: float) -> tuple[list[str], int, list[str]]:
    """A template's distinct words in corpus order, how many are needed, and the first few of which one must occur."""
    words = sorted(set(template.split()), key=order.index)
    need = ceil(threshold * len(words) - 1e-9)
    return words, need, words[:len(words) - need + 1]


def _blocks(words: Column, template: str) -> Column:
    """The runs of consecutive words that start at a word of ``template`` and are a little longer than it."""
    own, size = F.array(*map(F.lit, sorted(set(template.split())))), len(template.split())
    places = F.array(*map(F.lit, range(size + 1 + size // SLACK)))
    # Single places are read, because slice() copies the whole array each time.
    return F.array_compact(F.transform(words, lambda word, at: F.when(
        F.array_contains(own, word), F.transform(places, lambda place: F.get(words, at + place)))))


def _in_order(block: Column, template: str) -> Column:
    """The length of the longest common subsequence of a block and a template."""
    wanted = template.split()
    lengths = F.array(*[F.lit(0)] * (len(wanted) + 1))  # by the number of template words looked at
    places = F.array(*map(F.lit, range(1, len(wanted) + 1)))
    sequence = F.array(*map(F.lit, wanted))

    def read(before: Column, word: Column) -> Column:
        def extend(row: Column, place: Column) -> Column:
            matched = F.when(F.get(sequence, place - 1) == word, F.get(before, place - 1) + 1).otherwise(0)
            return F.concat(row, F.array(F.greatest(F.get(row, place - 1), F.get(before, place), matched)))

        return F.aggregate(places, F.array(F.lit(0)), extend)

    return F.element_at(F.aggregate(block, lengths, read), -1)


def _contained(run: Column, template: str, order: list[str], threshold: float) -> Column:
    """The share of a template's words that a block holds in order, or 0 below ``threshold``."""
    words, need, prefix = _prefix(template, order, threshold)
    block = F.array_intersect(F.array(*map(F.lit, order)), run)  # its template words in corpus order
    # After the first common word, at place i of the template and j of the block, only the rest can still match.
    reachable = F.lit(False)
    for i, word in enumerate(prefix):
        j = F.array_position(block, word)
        reachable = reachable | ((j > 0) & (F.least(F.lit(len(words) - i), F.size(block) - j + 1) >= need))
    common = F.array_intersect(block, F.array(*map(F.lit, words)))
    share = _in_order(run, template) / F.lit(float(len(template.split())))
    return F.when((F.size(block) >= need) & reachable & (F.size(common) >= need),
                  F.when(share >= threshold - 1e-9, share)).otherwise(F.lit(0.0))


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, phrases: dict[str, str] | None = None,
                  threshold: float = THRESHOLD) -> DataFrame:
    """Per document: n_words, the places of the fixed phrases, their labels, all labels, and a score.

    - ``n_base`` counts the places where a phrase's words stand consecutively,
      ``first_word`` and ``last_word`` are the lowest and highest of their word
      numbers (from 0; null without a place), ``base_labels`` their labels.
    - ``labels`` adds those of every template of which some block of consecutive words, about a
      quarter longer than the template, holds at least ``threshold`` of the words in order. Line
      breaks and punctuation do not matter. Both lists are distinct, sorted and joined by commas.
    - ``score`` is 1 where a phrase stands, else the largest share of a template found, else 0.

    A null text counts as empty. Every row is returned, whatever its doc_id.
    """
    templates, phrases = templates or TEMPLATES, phrases or PHRASES
    order = word_order(docs, templates)
    known = F.array(*map(F.lit, order))
    spaced = F.col("__spaced")

    base = docs.select("doc_id", spaced_words(F.coalesce("text", F.lit(""))).alias("__spaced")).withColumn(
        "__words", F.split(spaced, " "))
    held = F.array_intersect(known, F.col("__words"))
    words_of = [sorted(set(t.split())) for t in templates]
    possible = [F.size(F.array_intersect(F.col("__held"), F.array(*map(F.lit, w)))) >= ceil(threshold * len(w) - 1e-9)
                for w in words_of]
    places = [_starts(spaced, f" {p} ") for p in phrases]

    def largest_share(template: str) -> Column:
        found_in = F.transform(_blocks(F.col("__words"), template), lambda run: _contained(run, template, order, threshold))
        return F.coalesce(F.array_max(found_in), F.lit(0.0))

    found = base.withColumn("__held", held).select(
        "doc_id",
        (F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit(""))) - 1).cast("bigint").alias("n_words"),
        sum((F.when(spaced.contains(f" {p} "), _count(spaced, f" {p} ")).otherwise(F.lit(0)) for p in phrases),
            F.lit(0).cast("bigint")).alias("n_base"),
        F.least(*(a for a, _ in places)).alias("first_word"),
        F.greatest(*(b for _, b in places)).alias("last_word"),
        F.array_compact(F.array(*(F.when(spaced.contains(f" {p} "), F.lit(v)) for p, v in phrases.items()))).alias(
            "__base"),
        # Blocks are only formed where the whole document holds enough of the template.
        F.array(*(F.when(p, largest_share(t)).otherwise(F.lit(0.0)) for p, t in zip(possible, templates))).alias("__shares"))
    labels = F.array(*map(F.lit, templates.values()))
    ours = F.array_compact(F.zip_with("__shares", labels, lambda share, label: F.when(share > 0, label)))

    def joined(names: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(names)), ",")

    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", joined(F.col("__base")).alias("base_labels"),
        joined(F.concat("__base", ours)).alias("labels"),
        F.when(F.col("n_base") > 0, F.lit(1.0)).otherwise(F.array_max("__shares")).alias("score"))


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(read_texts(spark, tables_dir))
