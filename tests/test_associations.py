"""Jobs on what tags say together, on small made-up photo lines."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import permutations

from tagatlas.plans import associations
from tagatlas.plans.associations import distinctive_tags, region_guess, related_tags, tag_trends
from tagatlas.plans.stored import check_stored_counts
from tagatlas.plans.tags import tag_counts_per_country
from tagatlas.session import new_run_dir
from tests.fixtures import photo_lines_df, record, regions_df

LINES = "file_name string, line_offset bigint, line string"
WEST, EAST = {"f10": "2", "f11": "5"}, {"f10": "14", "f11": "5"}


def lines_of(spark, records: list[str]):
    return spark.createDataFrame([("f", i, r) for i, r in enumerate(records)], LINES)


def test_related_tags_of_short_and_very_long_lists(spark):
    rng = random.Random(7)
    fields = [",".join(rng.choices("abcdefg", k=rng.randint(0, 6))) for _ in range(80)]
    fields += [",".join(f"t{rng.randint(0, 2000)}" for _ in range(size)) for size in (64, 65, 130, 900)] + ["", ",,", "a", "a,a"]
    want = defaultdict(Counter)
    for field in fields:
        for a, b in permutations(set(field.split(",")) - {""}, 2):
            want[a][b] += 1
    got = defaultdict(list)
    for r in related_tags(lines_of(spark, [record(f8=f) for f in fields]), 3).orderBy("tag", "pos").collect():
        got[r["tag"]].append((r["related"], r["n"]))
    assert got == {a: sorted(found.items(), key=lambda x: (-x[1], x[0]))[:3] for a, found in want.items()}


def test_a_tag_used_everywhere_is_not_distinctive(spark):
    records = [record(f8="sea,sea,zoo", **WEST), record(f8="sea,art", **EAST)]
    got = {(r["country"], r["tag"]): (r["score"], r["n_countries"], r["pos"])
           for r in distinctive_tags(lines_of(spark, records), regions_df(spark)).collect()}
    assert got == {("WEST", "zoo"): (round(math.log(2), 6), 1, 1), ("WEST", "sea"): (0.0, 2, 2),
                   ("EAST", "art"): (round(math.log(2), 6), 1, 1), ("EAST", "sea"): (0.0, 2, 2)}


def test_trends_compare_with_the_calendar_year_before(spark):
    new_year = 1514764800  # 2018-01-01 00:00:00 UTC
    uploads = [new_year - 1, new_year, new_year + 5, new_year + 9, new_year + 3 * 366 * 86400]
    records = [record(f8="sea", f4=str(t), **WEST) for t in uploads]
    records += [record(f8="sea", f4=t, **WEST) for t in ("", "-5", "1.5", "123456789012", " 7")]
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        got = tag_trends(lines_of(spark, records), regions_df(spark)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(tuple, got)) == [("WEST", 2017, "sea", 1, 0, 1), ("WEST", 2018, "sea", 3, 1, 1), ("WEST", 2021, "sea", 1, 0, 1)]


def test_guesses_store_no_row_per_region(spark, monkeypatch):
    stored = {}

    def remember(session, name):
        return stored.setdefault(name, new_run_dir(session, name))

    monkeypatch.setattr(associations, "new_run_dir", remember)
    fields = [f"sea,zoo,t{i}" for i in range(50)]
    records = [record(f8="sea,zoo", **place) for place in (WEST, EAST)] + [record(f8=f, f10="", f11="5") for f in fields]
    results = []
    for most in (20_000, 0):  # gains copied to all tasks, and joined by tag
        stored.clear()
        monkeypatch.setattr(associations, "MAX_BROADCAST_TAGS", most, raising=False)
        results.append(sorted(map(tuple, region_guess(lines_of(spark, records), regions_df(spark)).collect())))
        rows = sum(spark.read.parquet(path).count() for name, path in stored.items() if name != "tag-model")
        assert rows <= len(fields)
    assert len(results[0]) == len(fields) and results[0] == results[1]


def test_guesses_equal_a_plain_model(spark):
    rng = random.Random(8)
    fields = lambda: ",".join(rng.choices(["sea", "zoo", "art", "snow", "x"], k=rng.randint(0, 5)))
    known = [(place, fields()) for place in [WEST] * 40 + [EAST] * 25]
    asked = [fields() for _ in range(30)] + ["unknown", "unknown,sea", "", "sea,sea,sea,sea,sea,sea"]
    records = [record(f8=f, **place) for place, f in known] + [record(f8=f, f10="", f11="5") for f in asked]
    got = {r["line_offset"]: (r["guess"], r["score"]) for r in region_guess(lines_of(spark, records), regions_df(spark)).collect()}

    counts, n_lines = {"WEST": Counter(), "EAST": Counter()}, Counter()
    for place, field in known:
        code, words = "WEST" if place is WEST else "EAST", [t for t in field.split(",") if t]
        counts[code].update(words)
        n_lines[code] += bool(words)
    vocabulary = set(counts["WEST"]) | set(counts["EAST"])
    want = {}
    for i, field in enumerate(asked, len(known)):
        if words := [t for t in field.split(",") if t in vocabulary]:
            want[i] = min((-round(math.log(n_lines[c] / n_lines.total()) + sum(
                math.log((n[t] + 1) / (n.total() + len(vocabulary))) for t in words), 6), c) for c, n in counts.items())
    assert got == {i: (code, -cost) for i, (cost, code) in want.items()}


def test_a_store_with_the_fresh_counts_gives_no_differences(spark):
    lines, regions = photo_lines_df(spark, extra=["broken"]), regions_df(spark)
    fresh = tag_counts_per_country(lines, regions).collect()
    rows = [(batch, r["country"], r["tag"], part) for r in fresh for batch, part in ((1, 1), (2, r["n"] - 1)) if part]
    schema = "batch_id bigint, country string, tag string, n bigint"
    assert check_stored_counts(spark.createDataFrame(rows, schema), lines, regions).collect() == []
    more = spark.createDataFrame(rows[1:] + [(3, "OLD", "", 4)], schema)
    _, country, tag, n = rows[0]
    total = next(r["n"] for r in fresh if (r["country"], r["tag"]) == (country, tag))
    got = sorted(map(tuple, check_stored_counts(more, lines, regions).collect()))
    assert got == sorted([(country, tag, total - n, total), ("OLD", "", 4, 0)])
