"""Photo line jobs: validation, typing, auditing and ingestion into a typed table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tagatlas.schemas import PHOTO_FIELD_COUNT
from tagatlas.session import new_run_dir, read_table
from tagatlas.sources.files import refuse_existing
from tagatlas.sources.photos import (
    key_columns,
    check_records,
    malformed_lines,
    parse_photo_lines,
    record_width_audit,
)
from tagatlas.functions.split import has_width

# Shared SQL: the valid photo lines typed field by field (23 fields after trailing empty ones are dropped).
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _sql_int(i: int, t: str) -> str:
    return f"CASE WHEN regexp_full_match(p[{i + 1}], '[+-]?[0-9]+') THEN TRY_CAST(p[{i + 1}] AS {t}) END"


def _sql_dec(i: int) -> str:
    x = f"trim(p[{i + 1}], {_WS})"
    v = f"CASE WHEN regexp_full_match({x}, {_DEC}) THEN TRY_CAST({x} AS DOUBLE) END"
    return f"CASE WHEN isfinite({v}) THEN {v} END"


LINE_WIDTH_SQL = (
    "CASE WHEN line = '' THEN 1 WHEN rtrim(line, chr(9)) = '' THEN 0 "
    "ELSE len(string_split(rtrim(line, chr(9)), chr(9))) END"
)

_TYPED = [
    ("photo_id", _sql_int(0, "BIGINT")), ("user_id", "p[2]"), ("user_nickname", "p[3]"),
    ("date_taken", "p[4]"), ("date_uploaded", "p[5]"), ("device", "p[6]"), ("title", "p[7]"),
    ("description", "p[8]"), ("user_tags", "p[9]"), ("machine_tags", "p[10]"),
    ("lon", _sql_dec(10)), ("lat", _sql_dec(11)), ("accuracy", _sql_int(12, "INTEGER")),
    ("page_url", "p[14]"), ("download_url", "p[15]"), ("license_name", "p[16]"), ("license_url", "p[17]"),
    ("server_id", _sql_int(17, "INTEGER")), ("farm_id", _sql_int(18, "INTEGER")), ("secret", "p[20]"),
    ("secret_original", "p[21]"), ("extension", "p[22]"), ("media_type", _sql_int(22, "INTEGER")),
]

VALID_PHOTO_LINES_SQL = (
    "SELECT file_name, line_offset, "
    + ", ".join(f"{expr} AS {name}" for name, expr in _TYPED)
    + f" FROM (SELECT file_name, line_offset, string_split(line, chr(9)) AS p FROM photo_lines"
    + f" WHERE {LINE_WIDTH_SQL} = {PHOTO_FIELD_COUNT}) v"
)

INVALID_PHOTO_LINES_SQL = (
    f"SELECT file_name, line_offset, CAST({LINE_WIDTH_SQL} AS INTEGER) AS n_fields, line "
    f"FROM photo_lines WHERE {LINE_WIDTH_SQL} <> {PHOTO_FIELD_COUNT}"
)

RECORD_WIDTH_AUDIT_SQL = (
    f"SELECT CAST({LINE_WIDTH_SQL} AS INTEGER) AS n_fields, count(*) AS n, "
    f"{LINE_WIDTH_SQL} = {PHOTO_FIELD_COUNT} AS valid FROM photo_lines GROUP BY 1, 3"
)

PARSE_COORDINATES_SQL = f"SELECT file_name, line_offset, photo_id, lat, lon FROM ({VALID_PHOTO_LINES_SQL}) t"


def photo_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw photo line table of a table folder: file_name, line_offset, line."""
    return read_table(spark, tables_dir, "photo_lines").select("file_name", "line_offset", "line")


@dataclass
class IngestResult:
    table: DataFrame
    malformed: int
    path: str


def photo_ingest_job(
    spark: SparkSession, lines: DataFrame, out_path: str, *, on_malformed: str = "fail"
) -> IngestResult:
    """Validate raw lines and write the typed 23-field table (plus file_name, line_offset) to ``out_path``.

    Fail mode checks the lines first, with a scan that stops at the first
    malformed line, and raises before anything is written, so a failed run
    leaves no table. Drop mode writes in a single pass and counts the skipped
    lines with an observation on that same pass.
    """
    refuse_existing(spark, out_path)
    keep = key_columns(lines)
    typed = parse_photo_lines(lines, keep=keep, on_malformed="drop")
    if on_malformed == "fail":
        check_records(lines)
        typed.write.mode("errorifexists").parquet(out_path)
        malformed = 0
    elif on_malformed == "drop":
        obs = Observation("photo_ingest")
        valid = has_width(F.col("line"), PHOTO_FIELD_COUNT)
        observed = lines.observe(obs, F.sum(F.when(valid, 0).otherwise(1)).alias("malformed"))
        parse_photo_lines(observed, keep=keep, on_malformed="drop").write.mode("errorifexists").parquet(out_path)
        malformed = int(obs.get.get("malformed") or 0)
    else:
        raise ValueError(f"on_malformed must be 'fail' or 'drop', got {on_malformed!r}")
    return IngestResult(spark.read.schema(typed.schema).parquet(out_path), malformed, out_path)


@dataclass
class QuarantineResult:
    typed: DataFrame
    quarantine: DataFrame
    valid_rows: int


def photo_ingest_quarantine_job(
    spark: SparkSession, lines: DataFrame, typed_path: str, quarantine_path: str
) -> QuarantineResult:
    """Split lines into a typed table of valid records and a quarantine of malformed lines.

    Each input row lands in exactly one output: the two writes use complementary
    predicates on the same field count. The quarantine keeps the line unchanged,
    with its field count and where it stands.
    """
    refuse_existing(spark, typed_path, quarantine_path)
    obs = Observation("photo_ingest_valid")
    typed, bad = parse_photo_lines(lines, keep=key_columns(lines), on_malformed="drop"), malformed_lines(lines)
    typed.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(typed_path)
    bad.write.mode("errorifexists").parquet(quarantine_path)
    return QuarantineResult(
        spark.read.schema(typed.schema).parquet(typed_path),
        spark.read.schema(bad.schema).parquet(quarantine_path),
        int(obs.get.get("rows") or 0),
    )


def parse_photo_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of the valid photo lines."""
    return parse_photo_lines(photo_lines(spark, tables_dir))


def invalid_photo_lines(lines: DataFrame, *, on_malformed: str = "drop") -> DataFrame:
    """Every line that is not a 23-field record; with ``on_malformed='fail'`` any such line raises instead."""
    if on_malformed == "fail":
        check_records(lines)
    return malformed_lines(lines)


def invalid_photo_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every photo line that is not a 23-field record."""
    return invalid_photo_lines(photo_lines(spark, tables_dir))


def record_width_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photo lines per field count."""
    return record_width_audit(photo_lines(spark, tables_dir))


def parse_coordinates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latitude and longitude of each valid photo line, null when unusable."""
    from tagatlas.sources.photos import select_photo_fields

    return select_photo_fields(photo_lines(spark, tables_dir), ["photo_id", "lat", "lon"])


def photo_ingest_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the photo lines (drop mode) into a new typed table and return that table."""
    out = new_run_dir(spark, "photo_ingest")
    return photo_ingest_job(spark, photo_lines(spark, tables_dir), out, on_malformed="drop").table


def photo_quarantine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest with quarantine; returns the quarantined (malformed) lines."""
    run = new_run_dir(spark, "photo_quarantine")
    res = photo_ingest_quarantine_job(spark, photo_lines(spark, tables_dir), f"{run}/typed", f"{run}/quarantine")
    return res.quarantine


def unusable_coordinate_lines(lines: DataFrame) -> DataFrame:
    """Valid lines whose lat or lon is not a finite number: where they stand, photo_id, and both as written."""
    typed = parse_photo_lines(lines.withColumn("_raw", F.col("line")), keep=("file_name", "line_offset", "_raw"))
    raw = F.split("_raw", "\t", -1)
    return typed.filter(F.col("lat").isNull() | F.col("lon").isNull()).select(
        "file_name", "line_offset", "photo_id", raw[10].alias("lon_text"), raw[11].alias("lat_text"))


def unusable_coordinate_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid photo line that cannot be located for want of usable coordinates."""
    return unusable_coordinate_lines(photo_lines(spark, tables_dir))
