"""Strict ISO-8601 UTC instants, cut to milliseconds.

Accepted text is ``YYYY-MM-DDTHH:MM:SS`` with an optional ``.`` and 1 to 9
fraction digits and a final ``Z``; nothing else (no spaces, offsets, bare dates,
epoch numbers).  The date and time must be real: 30 February, hour 24 and leap
seconds give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted shape of an instant.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"


def parse_instant(text: Column) -> Column:
    """The UTC instant named by ``text``, truncated (never rounded) to milliseconds.

    The first three fraction digits are kept and padded; the zone letter is parsed
    explicitly, so the result does not depend on the session time zone.
    """
    millis = F.rpad(F.regexp_extract(text, r"\.(\d+)Z\z", 1), 3, "0")
    canonical = F.concat(F.substring(text, 1, 19), F.lit("."), millis, F.lit("Z"))
    parsed = F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))
    return F.when(text.rlike(ISO_INSTANT), parsed)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)).cast("long") * F.lit(3_600_000_000))
