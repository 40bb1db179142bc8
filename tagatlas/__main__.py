"""Command-line jobs over files, for ``spark-submit``.

    spark-submit --py-files tagatlas.zip tagatlas/__main__.py word-count IN OUT [--shards N]
    python -m tagatlas word-count IN OUT [--shards N]
    python -m tagatlas top-tags IN REGIONS_CSV OUT K [--order key] [--keep-empty] [--decode] [--drop-malformed]
    python -m tagatlas top-tags-staged IN REGIONS_CSV COUNTS OUT K [--drop-malformed] [--strict-coordinates]
    python -m tagatlas ingest IN OUT [--drop-malformed] [--quarantine PATH]

IN is a folder of text files (photo TSV records or plain text), REGIONS_CSV a
headed CSV of region boxes. Outputs are new folders; an existing one is an
error. The session comes from ``spark-submit`` (or a local one for ``python -m``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tagatlas", description="Word counts and per-region top tags over files.")
    sub = p.add_subparsers(dest="job", required=True)

    wc = sub.add_parser("word-count", help="count words of text files into word<TAB>n lines")
    wc.add_argument("input")
    wc.add_argument("output")
    wc.add_argument("--shards", type=int, default=1, help="1 gives one totally ordered file")

    tt = sub.add_parser("top-tags", help="K tags per region from photo TSV files")
    tt.add_argument("input")
    tt.add_argument("regions")
    tt.add_argument("output")
    tt.add_argument("k", type=int)
    tt.add_argument("--order", choices=["count", "key"], default="count")
    tt.add_argument("--keep-empty", action="store_true", help="classic split rule: inner empty tags count")
    tt.add_argument("--decode", action="store_true", help="URL-decode tags after splitting")
    tt.add_argument("--drop-malformed", action="store_true")
    tt.add_argument("--strict-coordinates", action="store_true", help="fail on a line without usable coordinates")

    st = sub.add_parser("top-tags-staged", help="store full counts, then rank them")
    st.add_argument("input")
    st.add_argument("regions")
    st.add_argument("counts")
    st.add_argument("output")
    st.add_argument("k", type=int)
    st.add_argument("--drop-malformed", action="store_true")
    st.add_argument("--strict-coordinates", action="store_true", help="fail on a line without usable coordinates")

    ing = sub.add_parser("ingest", help="validate photo TSV files into a typed Parquet table")
    ing.add_argument("input")
    ing.add_argument("output")
    ing.add_argument("--drop-malformed", action="store_true")
    ing.add_argument("--quarantine", help="also write malformed lines to this folder")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if getattr(args, "k", 1) < 1:
        print("k must be at least 1", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"tagatlas {args.job}").getOrCreate()
    mode = "drop" if getattr(args, "drop_malformed", False) else "fail"
    if args.job == "word-count":
        from tagatlas.plans.words import word_count_sharded_job
        from tagatlas.sources.text import read_lines

        lines = read_lines(spark, args.input)
        word_count_sharded_job(spark, lines, args.output, shards=args.shards)
    elif args.job in ("top-tags", "top-tags-staged"):
        from tagatlas.plans.tags import top_tags_job, top_tags_staged_job
        from tagatlas.sources.photos import read_photo_files
        from tagatlas.sources.regions import read_regions

        lines = read_photo_files(spark, args.input)
        regions = read_regions(spark, args.regions)
        coordinates = "fail" if args.strict_coordinates else "null"
        if args.job == "top-tags":
            top_tags_job(spark, lines, regions, args.k, out_dir=args.output, on_malformed=mode, order=args.order,
                         on_bad_coord=coordinates, keep_empty=args.keep_empty, decode=args.decode)
        else:
            top_tags_staged_job(spark, lines, regions, args.k, counts_path=args.counts, out_dir=args.output,
                                on_malformed=mode, on_bad_coord=coordinates)
    elif args.job == "ingest":
        from tagatlas.plans.photos import photo_ingest_job, photo_ingest_quarantine_job
        from tagatlas.sources.photos import read_photo_files

        lines = read_photo_files(spark, args.input)
        if args.quarantine:
            photo_ingest_quarantine_job(spark, lines, args.output, args.quarantine)
        else:
            res = photo_ingest_job(spark, lines, args.output, on_malformed=mode)
            if res.malformed:
                print(f"skipped {res.malformed} malformed lines", file=sys.stderr)
    return 0


if __name__ == "__main__":
    sys.exit(main())
