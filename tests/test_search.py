"""The search index against a plain model of decoding and splitting."""

from __future__ import annotations

import math
import re
import urllib.parse
from collections import Counter

import pytest

from tagatlas.plans import search
from tagatlas.plans.journeys import photo_catalog_merge_from_tables
from tagatlas.plans.search import INDEX_COLUMNS, find_photos, photo_search_index_job, text_phrases


def words(text: str | None) -> list[str]:
    if text is None:
        return []
    if not re.search("%(?![0-9A-Fa-f]{2})", text):
        text = urllib.parse.unquote_plus(text, encoding="utf-8", errors="replace")
    return [w for w in re.split("[ \t\n\x0b\f\r]+", text.lower()) if w]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_index_equals_a_plain_model(spark, data_root, scratch, tables):
    photos = photo_catalog_merge_from_tables(spark, f"{data_root}/{tables}")
    index = photo_search_index_job(photos, f"{scratch}/index")
    assert index.columns == INDEX_COLUMNS
    want = {}
    for p in photos.select("photo_id", "title", "description", "user_tags").collect():
        tags = [w for tag in (p["user_tags"] or "").split(",") for w in words(tag)]
        kinds = [Counter(words(p["title"])), Counter(words(p["description"])), Counter(tags)]
        want |= {(w, p["photo_id"]): tuple(k[w] for k in kinds) for w in set().union(*kinds)}
    rows = index.collect()
    assert len(rows) == len(want)
    assert {(r[0], r[1]): tuple(r[2:]) for r in rows} == want
    word = max(want)[0]
    found = find_photos(spark, f"{scratch}/index", word.upper())
    assert {r["photo_id"] for r in found.collect()} == {photo for w, photo in want if w == word}


def test_no_task_of_the_index_grows_with_the_photos(spark, scratch, monkeypatch):
    monkeypatch.setattr(search, "TASK_PHOTOS", 100, raising=False)
    monkeypatch.setattr(search, "TASK_ROWS", 200, raising=False)
    photos = spark.range(2000).selectExpr("id AS photo_id", "'Red+house' AS title", "'' AS description", "'red' AS user_tags")
    index = photo_search_index_job(photos, f"{scratch}/even-index")
    files = [r["count"] for r in index.groupBy("_metadata.file_path").count().collect()]
    assert sum(files) == 4000 and max(files) < 600
    assert index.where("word = 'red' AND n_title = 1 AND n_description = 0 AND n_tags = 1").count() == 2000


def test_phrases_of_empty_and_one_word_lines(spark):
    assert text_phrases(spark.createDataFrame([], "value string")).collect() == []
    lines = spark.createDataFrame([("a",), ("",), (None,), ("a a a",)] + [("new  york",)] * 6, "value string")
    got = sorted(map(tuple, text_phrases(lines, 2).collect()))
    assert got == [("a", "a", 2, round(math.log(2 * 16 / 4**2), 6)), ("new", "york", 6, round(math.log(6 * 16 / 6**2), 6))]
