"""Strict number parsing for text fields.

Spark's cast from string to double also accepts ``nan``, ``inf``, hexadecimal
floats and a trailing ``d`` or ``f``, and it turns ``1e400`` into infinity. The
photo fields need the plain decimal spelling only, so a character-set check
guards the cast (cheaper than a regular expression on every field) and
non-finite results become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed around a coordinate: space, tab, line feed, vertical tab, form feed, carriage return.
EDGE_SPACE = " \t\n\x0b\f\r"
DECIMAL_CHARS = "0123456789.+-eE"
INTEGER_CHARS = "0123456789+-"


def _only(col: Column, chars: str) -> Column:
    """True when ``col`` is non-empty and made only of ``chars``."""
    return (col != "") & (F.translate(col, chars, "") == "")


def parse_decimal(c: Column | str) -> Column:
    """Finite double spelled by the text after trimming white space, else null.

    Only digits, point, signs and exponent letters may appear; within that
    alphabet the cast accepts exactly the plain decimal spellings (optional
    sign, digits with an optional point, optional exponent). Overflow to
    infinity becomes null.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = F.trim(col, F.lit(EDGE_SPACE))
    value = F.when(_only(text, DECIMAL_CHARS), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_integer(c: Column | str, dtype: str = "bigint") -> Column:
    """Integer spelled by the text exactly (optional sign, digits), else null; overflow is null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(_only(col, INTEGER_CHARS), col.try_cast(dtype))


def finite_or_null(c: Column | str) -> Column:
    """The double value when it is a finite number, else null (drops NaN and infinities)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.abs(col) < F.lit(float("inf")), col)
