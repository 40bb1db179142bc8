"""URL decoding of tags.

``'+'`` becomes a space and each ``%XX`` becomes that byte; the bytes are read as
UTF-8, with invalid sequences replaced by U+FFFD. A value holding a ``%`` that is
not followed by two hex digits cannot be decoded and is kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_decode_or_raw(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    # The decoder itself would accept signs as hex digits.
    return F.when(col.rlike("%(?![0-9A-Fa-f]{2})"), col).otherwise(F.coalesce(F.try_url_decode(col), col))
