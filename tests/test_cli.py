"""The command-line jobs, run in-process over small files written by the test."""

from __future__ import annotations

import glob
import os

from tagatlas.__main__ import main
from tests.fixtures import REGIONS, PHOTOS, photo_line


def lines_of(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out += fh.read().splitlines()
    return out


def test_word_count_cli(spark, scratch):
    src = os.path.join(scratch, "text")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("Le b Le\n\n b  c\r\nc\n")
    assert main(["word-count", src, os.path.join(scratch, "out")]) == 0
    assert lines_of(os.path.join(scratch, "out")) == ["Le\t2", "b\t2", "c\t2"]


def test_top_tags_cli(spark, scratch):
    src = os.path.join(scratch, "photos")
    os.makedirs(src)
    with open(os.path.join(src, "p.tsv"), "w", encoding="utf-8") as fh:
        for p, lon, lat, tags, _ in PHOTOS:
            fh.write(photo_line(p, lon, lat, tags) + "\n")
    regions = os.path.join(scratch, "regions.csv")
    with open(regions, "w", encoding="utf-8") as fh:
        fh.write("region_id,code,min_lon,min_lat,max_lon,max_lat,centre_lon,centre_lat\n")
        for r in REGIONS:
            fh.write(",".join(str(v) for v in r) + "\n")
    out = os.path.join(scratch, "out")
    assert main(["top-tags", src, regions, out, "2"]) == 0
    assert sorted(lines_of(out)) == sorted(["(EAST,caf%C3%A9)\t1", "(EAST,new%20york)\t1",
                                            "(WEST,zoo)\t3", "(WEST,beach)\t2"])
    assert len(glob.glob(os.path.join(out, "part-*"))) == 3
    parity = os.path.join(scratch, "parity")
    assert main(["top-tags", src, regions, parity, "2", "--order", "key", "--keep-empty"]) == 0
    assert "(WEST,art)\t1" in lines_of(parity)
    assert main(["top-tags", src, regions, os.path.join(scratch, "never"), "0"]) == 2


def test_ingest_cli(spark, scratch):
    src = os.path.join(scratch, "photos")
    os.makedirs(src)
    with open(os.path.join(src, "p.tsv"), "w", encoding="utf-8") as fh:
        fh.write(photo_line(1, 2.0, 5.0, "zoo") + "\n")
    assert main(["ingest", src, os.path.join(scratch, "strict")]) == 0
    with open(os.path.join(src, "q.tsv"), "w", encoding="utf-8") as fh:
        fh.write("not a record\n")
    assert main(["ingest", src, os.path.join(scratch, "dropped"), "--drop-malformed"]) == 0
    bad = os.path.join(scratch, "bad")
    assert main(["ingest", src, os.path.join(scratch, "split"), "--quarantine", bad]) == 0
    for name in ("strict", "dropped", "split"):
        assert [r["photo_id"] for r in spark.read.parquet(os.path.join(scratch, name)).collect()] == [1]
    assert [r["line"] for r in spark.read.parquet(bad).collect()] == ["not a record"]
