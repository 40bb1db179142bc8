"""Column expressions shared by the operators; all are built-in Spark functions."""

from tagatlas.functions.labels import pair_label, summary_item
from tagatlas.functions.numbers import parse_decimal, parse_integer
from tagatlas.functions.split import (
    WHITESPACE_RUN,
    split_keep_inner_empty,
    split_nonempty,
    split_width,
)
from tagatlas.functions.urls import url_decode_or_raw

__all__ = [
    "WHITESPACE_RUN",
    "pair_label",
    "parse_decimal",
    "parse_integer",
    "split_keep_inner_empty",
    "split_nonempty",
    "split_width",
    "summary_item",
    "url_decode_or_raw",
]
