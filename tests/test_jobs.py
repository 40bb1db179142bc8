"""Whole jobs: written shards and their order, fail mode, staging and restart, word output files."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import PySparkException

from tagatlas.operators.counts import merge_counts
from tagatlas.plans.tags import (
    tag_counts_per_country,
    top_tags,
    top_tags_combined_job,
    top_tags_job,
    top_tags_parity_job,
    top_tags_staged_job,
)
from tagatlas.plans.words import word_count_job, word_count_sharded_job, write_word_pairs
from tagatlas.operators.counts import word_count
from tests.fixtures import photo_line, photo_lines_df, regions_df


def part_files(folder):
    return sorted(glob.glob(os.path.join(folder, "part-*")))


def read_lines(path):
    with open(path, encoding="utf-8") as fh:
        return fh.read().split("\n")[:-1] if os.path.getsize(path) else []


@pytest.fixture()
def tables(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/photo_lines.parquet")
    boxes = spark.read.parquet(f"{small_dir}/country_boxes.parquet")
    return lines, boxes


def test_top_tags_job_writes_three_sorted_shards(spark, scratch, tables):
    lines, boxes = tables
    out = f"{scratch}/out"
    rows = top_tags_job(spark, lines, boxes, 3, out_dir=out, on_malformed="drop").collect()
    files = part_files(out)
    assert len(files) == 3
    by_country = {(r["country"], r["pos"]): (r["tag"], r["n"]) for r in rows}
    seen = []
    for f in files:
        keys = []
        for line in read_lines(f):
            label, n = line.split("\t")
            country, tag = label[1:-1].split(",", 1)
            keys.append(country)
            seen.append((country, tag, int(n)))
        # lines ordered by country, then rank
        positions = [next(p for (c, p), (t, _) in by_country.items() if c == country and t == tag)
                     for country, tag, _ in seen[len(seen) - len(keys):]]
        assert list(zip(keys, positions)) == sorted(zip(keys, positions))
    countries_per_file = [{ln.split(",")[0] for ln in read_lines(f)} for f in files]
    for i, a in enumerate(countries_per_file):
        for b in countries_per_file[i + 1:]:
            assert not a & b
    assert sorted(seen) == sorted((r["country"], r["tag"], r["n"]) for r in rows)


def test_existing_output_folder_is_refused(spark, scratch, tables):
    lines, boxes = tables
    out = f"{scratch}/out"
    os.makedirs(out)
    with pytest.raises(FileExistsError):
        top_tags_job(spark, lines, boxes, 3, out_dir=out, on_malformed="drop")


def test_k_rejected_before_reading(spark, scratch):
    missing = spark.createDataFrame([], "file_name string, line_offset bigint, line string")
    with pytest.raises(ValueError):
        top_tags_job(spark, missing, missing, 0, out_dir=f"{scratch}/never")
    assert not os.path.exists(f"{scratch}/never")


def test_fail_mode_stops_before_output(spark, scratch):
    lines = photo_lines_df(spark, extra=["a\tb"])
    out = f"{scratch}/out"
    with pytest.raises(PySparkException, match="malformed photo line"):
        top_tags_job(spark, lines, regions_df(spark), 2, out_dir=out)
    assert not os.path.exists(out)


def test_parity_job_lines(spark, scratch):
    out = f"{scratch}/out"
    top_tags_parity_job(spark, photo_lines_df(spark), regions_df(spark), 2, out_dir=out)
    written = sorted(line for f in part_files(out) for line in read_lines(f))
    assert written == sorted(["(DOT,)\t1", "(EAST,)\t1", "(EAST,caf%C3%A9)\t1", "(WEST,art)\t1", "(WEST,beach)\t2"])


def test_combined_and_staged_equal_one_pass(spark, scratch, tables):
    lines, boxes = tables
    one = {tuple(r) for r in top_tags_job(spark, lines, boxes, 3, out_dir=f"{scratch}/a", on_malformed="drop").collect()}
    comb = {tuple(r) for r in top_tags_combined_job(spark, lines, boxes, 3, out_dir=f"{scratch}/b",
                                                    on_malformed="drop").collect()}
    staged = {tuple(r) for r in top_tags_staged_job(spark, lines, boxes, 3, counts_path=f"{scratch}/counts",
                                                    out_dir=f"{scratch}/c", on_malformed="drop").collect()}
    assert one == comb == staged
    written = [sorted(ln for f in part_files(f"{scratch}/{d}") for ln in read_lines(f)) for d in "abc"]
    assert written[0] == written[1] == written[2]


def test_staged_rerun_reuses_stored_counts(spark, scratch, tables):
    lines, boxes = tables
    counts = f"{scratch}/counts"
    first = {tuple(r) for r in top_tags_staged_job(spark, lines, boxes, 3, counts_path=counts,
                                                   out_dir=f"{scratch}/o1", on_malformed="drop").collect()}
    again = {tuple(r) for r in top_tags_staged_job(spark, lines, boxes, 3, counts_path=counts,
                                                   out_dir=f"{scratch}/o2", on_malformed="drop").collect()}
    assert first == again
    with pytest.raises(ValueError):  # another input
        top_tags_staged_job(spark, lines.limit(5), boxes, 3, counts_path=counts, out_dir=f"{scratch}/o3",
                            on_malformed="drop")
    with pytest.raises(ValueError):  # another option
        top_tags_staged_job(spark, lines, boxes, 3, counts_path=counts, out_dir=f"{scratch}/o3")


def test_staged_job_leaves_foreign_folder_alone(spark, scratch):
    os.makedirs(f"{scratch}/counts")
    with open(f"{scratch}/counts/notes.txt", "w") as f:
        f.write("keep")
    with pytest.raises(FileExistsError):
        top_tags_staged_job(spark, photo_lines_df(spark), regions_df(spark), 2, counts_path=f"{scratch}/counts",
                            out_dir=f"{scratch}/out")
    assert os.listdir(f"{scratch}/counts") == ["notes.txt"]


def test_decoded_line_break_stays_on_one_line(spark, scratch):
    lines = photo_lines_df(spark).limit(0).union(spark.createDataFrame(
        [("f", 0, photo_line(1, 2.0, 5.0, "a%0Ab"))], "file_name string, line_offset bigint, line string"))
    rows = top_tags_job(spark, lines, regions_df(spark), 3, out_dir=f"{scratch}/out", decode=True).collect()
    assert [r["tag"] for r in rows] == ["a\nb"]
    assert [r["value"] for r in spark.read.text(f"{scratch}/out").collect()] == ["(WEST,a%0Ab)\t1"]


def test_strict_coordinates_fail_and_leave_no_output(spark, scratch):
    with pytest.raises(PySparkException):
        top_tags_job(spark, photo_lines_df(spark), regions_df(spark), 3, out_dir=f"{scratch}/out", on_bad_coord="fail")
    assert not os.path.exists(f"{scratch}/out")


def test_staged_first_stage_failure_leaves_no_output(spark, scratch):
    lines = photo_lines_df(spark, extra=[""])
    with pytest.raises(PySparkException):
        top_tags_staged_job(spark, lines, regions_df(spark), 2, counts_path=f"{scratch}/counts",
                            out_dir=f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_counts_of_halves_add_up(spark, tables):
    lines, boxes = tables
    a, b = lines.randomSplit([0.5, 0.5], seed=11)
    whole = {tuple(r) for r in tag_counts_per_country(lines, boxes).collect()}
    merged = {tuple(r) for r in merge_counts(tag_counts_per_country(a, boxes),
                                             tag_counts_per_country(b, boxes)).collect()}
    assert whole == merged


def test_result_does_not_depend_on_partitioning(spark, tables):
    lines, boxes = tables
    base = {tuple(r) for r in top_tags(lines, boxes, 3).collect()}
    shuffled = {tuple(r) for r in top_tags(lines.repartition(5), boxes, 3).collect()}
    assert base == shuffled


def test_word_count_job_single_sorted_file(spark, scratch, small_dir):
    text = spark.read.parquet(f"{small_dir}/text_lines.parquet")
    out = f"{scratch}/words"
    rows = word_count_job(spark, text, out).collect()
    files = part_files(out)
    assert len(files) == 1
    words = [ln.split("\t")[0] for ln in read_lines(files[0])]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
    assert len(words) == len(rows) == word_count(text).count()


def test_word_count_sharded_job(spark, scratch, small_dir):
    text = spark.read.parquet(f"{small_dir}/text_lines.parquet")
    out = f"{scratch}/words"
    word_count_sharded_job(spark, text, out, shards=3)
    files = part_files(out)
    assert len(files) == 3
    all_words = []
    for f in files:
        words = [ln.split("\t")[0] for ln in read_lines(f)]
        assert words == sorted(words, key=lambda w: w.encode("utf-8"))
        all_words += words
    assert len(all_words) == len(set(all_words)) == word_count(text).count()


def test_exact_shard_count_with_few_keys(spark, scratch):
    df = spark.createDataFrame([("only", 1)], "word string, n long")
    from tagatlas.sources.sinks import pair_line, write_sharded

    write_sharded(df, f"{scratch}/s", pair_line("word", "n"), shards=4, by=["word"], order=["word"])
    assert len(part_files(f"{scratch}/s")) == 4


def test_pairs_sink_round_trip(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("b c", 22)], "word string, n long")
    back = {tuple(r) for r in write_word_pairs(spark, df, f"{scratch}/p").collect()}
    assert back == {("a", "1"), ("b c", "22")}
    with pytest.raises(PySparkException):
        write_word_pairs(spark, df, f"{scratch}/p")
