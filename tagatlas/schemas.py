"""Schemas of the tables the jobs read and write."""

from __future__ import annotations

# The 23 tab-separated fields of a photo record, in file order, with the type each is parsed to.
PHOTO_FIELDS: list[tuple[str, str]] = [
    ("photo_id", "bigint"),
    ("user_id", "string"),
    ("user_nickname", "string"),
    ("date_taken", "string"),
    ("date_uploaded", "string"),
    ("device", "string"),
    ("title", "string"),
    ("description", "string"),
    ("user_tags", "string"),
    ("machine_tags", "string"),
    ("lon", "double"),
    ("lat", "double"),
    ("accuracy", "int"),
    ("page_url", "string"),
    ("download_url", "string"),
    ("license_name", "string"),
    ("license_url", "string"),
    ("server_id", "int"),
    ("farm_id", "int"),
    ("secret", "string"),
    ("secret_original", "string"),
    ("extension", "string"),
    ("media_type", "int"),
]
PHOTO_FIELD_COUNT = len(PHOTO_FIELDS)
PHOTO_COLUMNS = [name for name, _ in PHOTO_FIELDS]

# Line identity carried through every per-line output.
LINE_KEY = ["file_name", "line_offset"]

PHOTO_LINE_SCHEMA = "file_name STRING, line_offset BIGINT, line STRING"
TEXT_LINE_SCHEMA = "file_name STRING, line_offset BIGINT, value STRING"

TYPED_PHOTO_SCHEMA = ", ".join(
    ["file_name STRING", "line_offset BIGINT"] + [f"{n} {t.upper()}" for n, t in PHOTO_FIELDS]
)

REGION_SCHEMA = (
    "region_id INT, code STRING, min_lon DOUBLE, min_lat DOUBLE, "
    "max_lon DOUBLE, max_lat DOUBLE, centre_lon DOUBLE, centre_lat DOUBLE"
)
REGION_COLUMNS = [c.split()[0] for c in REGION_SCHEMA.split(", ")]

COUNT_SCHEMA = "country STRING, tag STRING, n BIGINT"
BATCH_COUNT_SCHEMA = "batch_id BIGINT, country STRING, tag STRING, n BIGINT"
WORD_COUNT_SCHEMA = "word STRING, n BIGINT"
