"""Parsing the corpus's text time stamps.

The corpus keeps ``scraped_at``, ``inserted_at`` and ``updated_at`` as text in three layouts:
``YYYY-MM-DD HH:MM:SS[.ffffff]``, ``YYYY-MM-DDTHH:MM:SSZ`` and ``YYYY/MM/DD HH:MM``. All are UTC.
Anything else, impossible dates included, parses to NULL.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each accepted layout: a pattern that the whole text must match, and the parse format used
# after an explicit UTC offset is appended (so the session time zone plays no part).
_LAYOUTS = (
    ("^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?$", "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"),
    ("^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z$", "yyyy-MM-dd'T'HH:mm:ss'Z'XXX"),
    ("^\\d{4}/\\d{2}/\\d{2} \\d{2}:\\d{2}$", "yyyy/MM/dd HH:mmXXX"),
)


def parse_corpus_time(text: Column) -> Column:
    """UTC time stamp of a corpus time field, or NULL when it matches no layout."""
    with_offset = F.concat(text, F.lit("+00:00"))
    parsed = None
    for pattern, layout in _LAYOUTS:
        value = F.try_to_timestamp(with_offset, F.lit(layout))
        cond = text.rlike(pattern)
        parsed = F.when(cond, value) if parsed is None else parsed.when(cond, value)
    return parsed.otherwise(F.lit(None).cast("timestamp"))


def utc_month(time: Column) -> Column:
    """The month of a time stamp in UTC as ``YYYY-MM``, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))
    return F.date_format(day, "yyyy-MM")


def is_before(time: Column, moment: str) -> Column:
    """Whether a time stamp lies before ``moment``, an ISO date and time in UTC."""
    since_epoch = datetime.fromisoformat(moment).replace(tzinfo=timezone.utc) - datetime.fromtimestamp(0, timezone.utc)
    return F.unix_micros(time) < since_epoch // timedelta(microseconds=1)
