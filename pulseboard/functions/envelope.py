"""Decoding of topic record keys and values.

A record key is an 8-byte big-endian two's-complement integer (an account id on
the event topic, an event id on the keyed topic).  A value is raw bytes that a
producer intends to be UTF-8 JSON text; nothing guarantees it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_id(key: str | Column = "key") -> Column:
    """The key as a signed 64-bit integer; null unless it is exactly 8 bytes."""
    k = _col(key)
    # conv with a negative target base reads the 16 hex digits as two's complement.
    return F.when(F.length(k) == 8, F.conv(F.hex(k), 16, -10).cast("long"))


def utf8_flag(value: str | Column = "value") -> Column:
    """True for valid UTF-8 bytes, false for invalid ones, null for a null value."""
    v = _col(value)
    return F.when(v.isNotNull(), F.is_valid_utf8(v.cast("string")))


def value_text(value: str | Column = "value") -> Column:
    """The value as text when it is valid UTF-8, else null."""
    v = _col(value)
    s = v.cast("string")
    return F.when(F.is_valid_utf8(s), s)


def lenient_text(value: str | Column = "value") -> Column:
    """The value as text, invalid byte sequences replaced by U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))
