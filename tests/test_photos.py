"""Photo record validation, typing, auditing and ingestion."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from tagatlas.plans.photos import photo_ingest_job, photo_ingest_quarantine_job
from tagatlas.sources.photos import (
    read_photos,
    MalformedRecordError,
    malformed_lines,
    parse_photo_lines,
    record_width_audit,
    validate_records,
)
from tests.fixtures import VALID_FIELDS, record


def lines_df(spark, lines):
    return spark.createDataFrame(
        [("f.tsv", i, line) for i, line in enumerate(lines)], "file_name string, line_offset bigint, line string"
    )


VARIANTS = {
    "plain": (record(), True),
    "two tabs appended": (record() + "\t\t", True),
    "quoted title": (record(f6='"quoted'), True),
    "accuracy high": (record(f12="high"), True),
    "last field empty": ("\t".join(VALID_FIELDS[:22] + [""]), False),
    "24th field": (record() + "\textra", False),
    "empty line": ("", False),
    "truncated": ("\t".join(VALID_FIELDS[:10]), False),
    "lon east": (record(f10="east"), True),
    "lon empty": (record(f10="", f11=""), True),
}


def test_validity_of_variants(spark):
    names = list(VARIANTS)
    df = lines_df(spark, [VARIANTS[n][0] for n in names])
    valid = {r["line_offset"] for r in parse_photo_lines(df).collect()}
    bad = {r["line_offset"] for r in malformed_lines(df).collect()}
    for i, n in enumerate(names):
        assert (i in valid) == VARIANTS[n][1], n
        assert (i in bad) != VARIANTS[n][1], n


def test_typed_fields(spark):
    df = lines_df(spark, [record(f12="high", f6='"quoted'), record(f10=" 4.2", f11="nan")])
    rows = sorted(parse_photo_lines(df).collect(), key=lambda r: r["line_offset"])
    first, second = rows
    assert first["photo_id"] == 1 and first["accuracy"] is None and first["title"] == '"quoted'
    assert first["lon"] == 2.0 and first["lat"] == 5.0 and first["media_type"] == 0
    assert first["user_tags"] == "zoo,zoo,art" and first["description"] == ""
    assert second["lon"] == 4.2 and second["lat"] is None
    assert len(parse_photo_lines(df).columns) == 25


def test_fail_mode_raises_on_malformed(spark):
    df = lines_df(spark, [record(), ""])
    with pytest.raises(PySparkException, match="malformed photo line"):
        validate_records(df, on_malformed="fail").count()
    assert validate_records(df, on_malformed="drop").count() == 1


def test_audit_counts(spark):
    df = lines_df(spark, [record(), record(), "", "\t\t", record() + "\tx"])
    got = {r["n_fields"]: (r["n"], r["valid"]) for r in record_width_audit(df).collect()}
    assert got == {23: (2, True), 1: (1, False), 0: (1, False), 24: (1, False)}


def test_ingest_fail_mode_writes_nothing(spark, scratch):
    df = lines_df(spark, [record(), "broken"])
    out = os.path.join(scratch, "typed")
    with pytest.raises(MalformedRecordError):
        photo_ingest_job(spark, df, out)
    assert not os.path.exists(out)


def test_ingest_drop_mode_counts_malformed(spark, scratch):
    df = lines_df(spark, [record(), record(), "broken", ""])
    res = photo_ingest_job(spark, df, os.path.join(scratch, "typed"), on_malformed="drop")
    assert res.malformed == 2
    assert res.table.count() == 2
    assert [f.dataType.simpleString() for f in res.table.schema][:3] == ["string", "bigint", "bigint"]


def test_quarantine_holds_each_line_once(spark, scratch, small_dir):
    lines = spark.read.parquet(f"{small_dir}/photo_lines.parquet")
    res = photo_ingest_quarantine_job(spark, lines, f"{scratch}/typed", f"{scratch}/quarantine")
    keys_typed = {(r[0], r[1]) for r in res.typed.select("file_name", "line_offset").collect()}
    keys_bad = {(r[0], r[1]) for r in res.quarantine.select("file_name", "line_offset").collect()}
    keys_all = {(r[0], r[1]) for r in lines.select("file_name", "line_offset").collect()}
    assert not keys_typed & keys_bad
    assert keys_typed | keys_bad == keys_all
    assert res.valid_rows + res.quarantine.count() == lines.count()


def test_coordinates_from_text(spark):
    from tagatlas.sources.photos import with_coordinates

    df = spark.createDataFrame([("5", " 2.5"), ("east", "1"), ("", "")], "lat_text string, lon_text string")
    got = [(r["lat"], r["lon"]) for r in with_coordinates(df).collect()]
    assert got == [(5.0, 2.5), (None, 1.0), (None, None)]
    with pytest.raises(PySparkException, match="unusable coordinates"):
        with_coordinates(df, on_bad_coord="fail").collect()
    assert with_coordinates(df.limit(1), on_bad_coord="fail").count() == 1


def test_read_photos_from_files(spark, scratch):
    path = os.path.join(scratch, "photos")
    os.makedirs(path)
    with open(os.path.join(path, "a.tsv"), "w", encoding="utf-8") as fh:
        fh.write(record() + "\n" + record(f0="2") + "\t\t\n")
    rows = read_photos(spark, path).collect()
    assert sorted(r["photo_id"] for r in rows) == [1, 2]
    assert rows[0]["file_name"].endswith("a.tsv")


def test_invalid_lines_fail_mode(spark):
    from tagatlas.plans.photos import invalid_photo_lines

    clean = lines_df(spark, [record(), record() + "\t"])
    assert invalid_photo_lines(clean, on_malformed="fail").count() == 0
    dirty = lines_df(spark, [record(), "x\ty"])
    assert invalid_photo_lines(dirty).count() == 1
    with pytest.raises(MalformedRecordError, match="f.tsv:1: expected 23, got 2"):
        invalid_photo_lines(dirty, on_malformed="fail")
