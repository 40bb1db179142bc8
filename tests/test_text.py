"""Reading text files as lines: every file of a folder, line endings LF, CR and CRLF."""

from __future__ import annotations

import os

from tagatlas.operators.counts import word_count
from tagatlas.sources.text import read_lines


def test_line_endings_and_nested_files(spark, scratch):
    root = os.path.join(scratch, "text")
    os.makedirs(os.path.join(root, "feed-1"))
    with open(os.path.join(root, "a.txt"), "wb") as fh:
        fh.write(b"one two\r\nthree\rfour\n\n  five\n")
    with open(os.path.join(root, "feed-1", "b.txt"), "wb") as fh:
        fh.write("café x y".encode("utf-8"))  # no final line feed
    rows = read_lines(spark, root, with_file=True).collect()
    values = sorted(r["value"] for r in rows)
    assert values == sorted(["one two", "three", "four", "", "  five", "café x y"])
    assert {os.path.basename(r["file_name"]) for r in rows} == {"a.txt", "b.txt"}
    counts = {r["word"]: r["n"] for r in word_count(read_lines(spark, root)).collect()}
    assert counts == {"one": 1, "two": 1, "three": 1, "four": 1, "five": 1, "café": 1, "x y": 1}
