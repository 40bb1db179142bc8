"""Frequent-item summaries: error bounds against exact counts on skewed, many-partition input."""

from __future__ import annotations

import random
from collections import Counter

from tagatlas.operators.sketches import approx_top_k, frequent_items, heavy_hitters


def skewed_items(n=60000, seed=5):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(4000)]
    weights = [1.0 / (i + 1) ** 1.1 for i in range(len(words))]
    return rng.choices(words, weights, k=n)


def test_frequent_item_bounds(spark):
    items = skewed_items()
    df = spark.createDataFrame([(w,) for w in items], "w string").repartition(7)
    eps = 0.002
    exact = Counter(items)
    total = len(items)
    est = {r["w"]: r["est"] for r in frequent_items(df, "w", eps=eps).collect()}
    for w, n in exact.items():
        assert n <= est[w] <= n + eps * total if w in est else n <= eps * total


def test_heavy_hitter_bounds(spark):
    items = skewed_items()
    df = spark.createDataFrame([(w,) for w in items], "w string").repartition(5)
    phi, eps = 0.01, 0.002
    exact = Counter(items)
    total = len(items)
    got = {r["w"]: r["est"] for r in heavy_hitters(df, "w", phi=phi, eps=eps).collect()}
    for w, n in exact.items():
        if n >= phi * total:
            assert w in got
        if n < (phi - eps) * total:
            assert w not in got
    for w, e in got.items():
        assert exact[w] <= e <= exact[w] + eps * total


def test_approx_top_k_bounds_per_group(spark):
    rng = random.Random(9)
    rows = [("BIG", w) for w in skewed_items(40000)] + [("SMALL", f"s{rng.randint(0, 3)}") for _ in range(50)]
    df = spark.createDataFrame(rows, "g string, item string").repartition(6)
    k, eps = 5, 0.002
    got = approx_top_k(df, k, by="g", item="item", eps=eps).collect()
    for g in ("BIG", "SMALL"):
        exact = Counter(i for gg, i in rows if gg == g)
        total = sum(exact.values())
        mk = sorted(exact.values(), reverse=True)[min(k, len(exact)) - 1]
        reported = {r["item"]: r["est"] for r in got if r["g"] == g}
        assert len(reported) == min(k, len(exact))
        for item, n in exact.items():
            if n >= mk + 2 * eps * total:
                assert item in reported
            if n < mk - 2 * eps * total:
                assert item not in reported
        for item, e in reported.items():
            assert abs(e - exact[item]) <= eps * total


def test_bounds_hold_when_one_task_sees_far_more_items_than_it_tracks(spark):
    items = skewed_items(30000, seed=2) + [f"once{i}" for i in range(20000)]
    eps = 0.005
    df = spark.createDataFrame([(w,) for w in items], "w string").coalesce(1)
    est = {r["w"]: r["est"] for r in frequent_items(df, "w", eps=eps).collect()}
    assert len(est) <= 2 / eps
    for w, n in Counter(items).items():
        assert n <= est[w] <= n + eps * len(items) if w in est else n <= eps * len(items)


def test_small_groups_are_counted_exactly_and_empty_input_has_no_items(spark):
    df = spark.createDataFrame([("a", w) for w in "xxyzz"] + [("b", "x"), (None, "y")], "g string, w string")
    got = {tuple(r) for r in frequent_items(df, "w", eps=0.1, by=["g"]).collect()}
    assert got == {("a", "x", 2), ("a", "y", 1), ("a", "z", 2), ("b", "x", 1), (None, "y", 1)}
    assert heavy_hitters(df.limit(0), "w", phi=0.1, eps=0.01).collect() == []
