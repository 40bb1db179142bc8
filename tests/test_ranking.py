"""Top K per group, summaries and labels, on the fixture photos and on built count tables."""

from __future__ import annotations

import random

import pytest

from tagatlas.operators.ranking import summarize, top_k, with_label
from tagatlas.plans.tags import top_tags
from tests.fixtures import photo_lines_df, regions_df
from tests.plan_text import plan_text


def summaries(ranked):
    return {r["country"]: r["summary"] for r in summarize(ranked).collect()}


def test_fixture_summaries_default(spark):
    ranked = top_tags(photo_lines_df(spark), regions_df(spark), 2)
    assert summaries(ranked) == {"EAST": "caf%C3%A9[1],new%20york[1]", "WEST": "zoo[3],beach[2]"}


def test_fixture_summaries_classic_order(spark):
    ranked = top_tags(photo_lines_df(spark), regions_df(spark), 2, order="key", keep_empty=True)
    assert summaries(ranked) == {"DOT": "[1]", "EAST": "[1],caf%C3%A9[1]", "WEST": "art[1],beach[2]"}


def test_fixture_summaries_decoded(spark):
    ranked = top_tags(photo_lines_df(spark), regions_df(spark), 2, decode=True)
    assert summaries(ranked) == {"EAST": "new york[2],café[1]", "WEST": "zoo[3],beach[2]"}


def test_labels(spark):
    df = spark.createDataFrame([("XX", "", 1, 1), ("XX", "a,b)", 2, 2)], "country string, tag string, n long, pos long")
    assert sorted(r["label"] for r in with_label(df).collect()) == ["(XX,)", "(XX,a,b))"]


def _counts(spark, seed=3):
    rng = random.Random(seed)
    rows = [("HOT", f"t{i:04d}", rng.choice([1, 1, 2, 3, 5, 5, 9])) for i in range(3000)]
    rows += [(c, f"t{i}", rng.randint(1, 4)) for c in ("A", "B") for i in range(20)] + [("ONE", "x", 1)]
    return rows, spark.createDataFrame(rows, "country string, tag string, n long")


def _expected(rows, k, key=lambda r: (-r[2], r[1])):
    out = {}
    for c in {r[0] for r in rows}:
        group = sorted((r for r in rows if r[0] == c), key=key)[:k]
        for pos, r in enumerate(group, 1):
            out[(c, r[1])] = (r[2], pos)
    return out


@pytest.mark.parametrize("k", [1, 3, 25])
def test_top_k_matches_sort_model(spark, k):
    rows, df = _counts(spark)
    got = {(r["country"], r["tag"]): (r["n"], r["pos"]) for r in top_k(df, k).collect()}
    assert got == _expected(rows, k)
    first = {(r["country"], r["tag"]): (r["n"], r["pos"]) for r in top_k(df, k, order="key").collect()}
    assert first == _expected(rows, k, key=lambda r: r[1])


def test_top_k_is_prefix_of_top_k_plus_one(spark):
    _, df = _counts(spark)
    small = {tuple(r) for r in top_k(df, 4).collect()}
    large = {tuple(r) for r in top_k(df, 5).filter("pos <= 4").collect()}
    assert small == large


def test_large_k_two_level_path_equals_model(spark):
    rows, df = _counts(spark)
    old = spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "10")
    try:
        got = {(r["country"], r["tag"]): (r["n"], r["pos"]) for r in top_k(df, 50).collect()}
    finally:
        spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", old)
    assert got == _expected(rows, 50)


def test_global_top_k(spark):
    rows, df = _counts(spark)
    got = [(r["tag"], r["n"], r["pos"]) for r in top_k(df.filter("country = 'HOT'"), 5, by=[]).orderBy("pos").collect()]
    want = sorted((r for r in rows if r[0] == "HOT"), key=lambda r: (-r[2], r[1]))[:5]
    assert got == [(r[1], r[2], i) for i, r in enumerate(want, 1)]


def test_k_must_be_positive(spark):
    _, df = _counts(spark)
    for bad in (0, -1, 1.5, True):
        with pytest.raises(ValueError):
            top_k(df, bad)


def test_partial_group_limit_before_shuffle(spark):
    _, df = _counts(spark)
    plan = plan_text(top_k(df, 3), "extended")
    assert "WindowGroupLimit" in plan and "Partial" in plan
