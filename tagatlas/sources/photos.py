"""Photo records: validation, typing and auditing of raw tab-separated lines.

A line is a valid record when it holds exactly 23 fields after trailing empty
fields are removed (extra trailing tabs are fine; an empty last field, a
non-empty 24th field, a truncated or an empty line are not). Valid lines are
typed field by field: integers must be spelled exactly, coordinates must be
finite decimals after trimming white space, and every text field is kept raw.
Nothing is decoded, trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.functions.numbers import parse_decimal, parse_integer
from tagatlas.functions.split import TAB, has_width, split_width
from tagatlas.schemas import PHOTO_FIELD_COUNT, PHOTO_FIELDS
from tagatlas.sources.text import read_lines

MALFORMED_MODES = ("fail", "drop")


class MalformedRecordError(ValueError):
    """Raised when a job in fail mode meets a line that is not a 23-field record."""


def _check_mode(on_malformed: str) -> None:
    if on_malformed not in MALFORMED_MODES:
        raise ValueError(f"on_malformed must be one of {MALFORMED_MODES}, got {on_malformed!r}")


def _typed_field(parts: Column, index: int, dtype: str) -> Column:
    raw = F.get(parts, index)
    if dtype == "double":
        return parse_decimal(raw)
    if dtype in ("bigint", "int"):
        return parse_integer(raw, dtype)
    return raw


def with_record_width(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``n_fields``: tab-separated fields after trailing empty ones are removed."""
    return lines.withColumn("n_fields", split_width(F.col(line_col)))


def _fail_unless_valid(line: Column, columns: list[str]) -> Column:
    where = [F.lit("malformed photo line")]
    if "file_name" in columns:
        where += [F.lit(" "), F.coalesce(F.col("file_name"), F.lit("?"))]
    if "line_offset" in columns:
        where += [F.lit(":"), F.coalesce(F.col("line_offset").cast("string"), F.lit("?"))]
    message = F.concat(*where, F.lit(f": expected {PHOTO_FIELD_COUNT}, got "), split_width(line).cast("string"))
    return F.when(has_width(line, PHOTO_FIELD_COUNT), F.lit(True)).otherwise(F.raise_error(message))


def validate_records(lines: DataFrame, *, line_col: str = "line", on_malformed: str = "fail") -> DataFrame:
    """Keep 23-field lines; in fail mode the first other line raises when the plan runs.

    The check is a filter, so the optimizer cannot prune it away. ``file_name``
    and ``line_offset`` are quoted in the error when present.
    """
    _check_mode(on_malformed)
    if on_malformed == "drop":
        return lines.filter(has_width(F.col(line_col), PHOTO_FIELD_COUNT))
    return lines.filter(_fail_unless_valid(F.col(line_col), lines.columns))


def parse_photo_lines(
    lines: DataFrame,
    *,
    line_col: str = "line",
    keep: tuple[str, ...] = ("file_name", "line_offset"),
    on_malformed: str = "drop",
) -> DataFrame:
    """Typed 23-field records of the valid lines, with the ``keep`` columns in front.

    One output row per valid input row; repeated lines stay repeated.
    """
    valid = validate_records(lines, line_col=line_col, on_malformed=on_malformed)
    with_parts = valid.select(*keep, F.split(F.col(line_col), TAB, -1).alias("_parts"))
    parts = F.col("_parts")
    return with_parts.select(
        *keep, *[_typed_field(parts, i, dtype).alias(name) for i, (name, dtype) in enumerate(PHOTO_FIELDS)]
    )


def type_all_lines(lines: DataFrame) -> DataFrame:
    """Every line with its 23 typed fields, all of them null where the line is malformed."""
    parts = F.when(has_width(F.col("line"), PHOTO_FIELD_COUNT), F.split("line", TAB, -1))
    split = lines.select("file_name", "line_offset", "line", parts.alias("_parts"))
    return split.select("file_name", "line_offset", "line", *[
        _typed_field(F.col("_parts"), i, dtype).alias(name) for i, (name, dtype) in enumerate(PHOTO_FIELDS)])


def select_photo_fields(lines: DataFrame, fields: list[str], *, line_col: str = "line",
                        keep: tuple[str, ...] = ("file_name", "line_offset"),
                        on_malformed: str = "drop") -> DataFrame:
    """Like ``parse_photo_lines`` but typing only ``fields``; cheaper when a job needs few columns."""
    index = {name: (i, dtype) for i, (name, dtype) in enumerate(PHOTO_FIELDS)}
    valid = validate_records(lines, line_col=line_col, on_malformed=on_malformed)
    with_parts = valid.select(*keep, F.split(F.col(line_col), TAB, -1).alias("_parts"))
    parts = F.col("_parts")
    return with_parts.select(*keep, *[_typed_field(parts, *index[f]).alias(f) for f in fields])


def key_columns(lines: DataFrame) -> tuple[str, ...]:
    """The columns saying where a line stands that ``lines`` has: files read as text carry no offsets."""
    return tuple(c for c in ("file_name", "line_offset") if c in lines.columns)


def malformed_lines(lines: DataFrame, *, line_col: str = "line") -> DataFrame:
    """Every line that is not a 23-field record: its key columns, n_fields, line."""
    return (
        with_record_width(lines, line_col)
        .filter(F.col("n_fields") != PHOTO_FIELD_COUNT)
        .select(*key_columns(lines), "n_fields", F.col(line_col).alias("line"))
    )


def check_records(lines: DataFrame, *, line_col: str = "line") -> None:
    """Raise ``MalformedRecordError`` naming the first malformed line, if there is one.

    The scan stops as soon as one is found; a clean input is read once.
    """
    bad = malformed_lines(lines, line_col=line_col).drop("line").limit(1).collect()
    if bad:
        b = bad[0].asDict()
        place = ":".join(str(b[c]) for c in key_columns(lines))
        raise MalformedRecordError(
            f"malformed photo line {place}: expected {PHOTO_FIELD_COUNT}, got {b['n_fields']}"
        )


def record_width_audit(lines: DataFrame, *, line_col: str = "line") -> DataFrame:
    """Lines per field count: n_fields, n, valid. One partial aggregate per task, then a tiny shuffle."""
    return (
        lines.groupBy(split_width(F.col(line_col)).alias("n_fields"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("valid", F.col("n_fields") == PHOTO_FIELD_COUNT)
    )


def read_photo_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw photo TSV files as ``file_name, line`` rows, ready for ``parse_photo_lines``."""
    return read_lines(spark, path, with_file=True).withColumnRenamed("value", "line")


def read_photos(spark: SparkSession, path: str, *, on_malformed: str = "fail") -> DataFrame:
    """Typed photo records of every TSV file under ``path``: file_name plus the 23 fields."""
    return parse_photo_lines(read_photo_files(spark, path), keep=("file_name",), on_malformed=on_malformed)


COORDINATE_MODES = ("null", "fail")


def with_coordinates(
    df: DataFrame,
    *,
    lat_text: str = "lat_text",
    lon_text: str = "lon_text",
    on_bad_coord: str = "null",
) -> DataFrame:
    """Add ``lat`` and ``lon`` as doubles parsed from raw text columns.

    A value that is not a finite decimal after trimming white space becomes
    null (the row is then unlocated); with ``on_bad_coord='fail'`` any such
    value, empty ones included, raises when the plan runs. No range check.
    """
    if on_bad_coord not in COORDINATE_MODES:
        raise ValueError(f"on_bad_coord must be one of {COORDINATE_MODES}, got {on_bad_coord!r}")
    out = df.withColumns({"lat": parse_decimal(F.col(lat_text)), "lon": parse_decimal(F.col(lon_text))})
    if on_bad_coord == "fail":
        ok = F.col("lat").isNotNull() & F.col("lon").isNotNull()
        message = F.concat(F.lit("unusable coordinates: lat="), F.coalesce(F.col(lat_text), F.lit("null")),
                           F.lit(" lon="), F.coalesce(F.col(lon_text), F.lit("null")))
        out = out.filter(F.when(ok, F.lit(True)).otherwise(F.raise_error(message)))
    return out
