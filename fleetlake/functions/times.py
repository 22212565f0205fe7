"""Time column expressions that do not depend on the session time zone.

Feed times are UTC. Spark renders and truncates timestamps in the session time
zone, so these helpers work on epoch microseconds and on strings carrying an
explicit ``Z`` zone, giving the same instants whatever the session says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Feed time shapes.
CLOCK_MINUTE = r"^[0-9]{2}:[0-9]{2}$"
DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
ISO_INSTANT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}:?[0-9]{2})?$"
)
HAS_ZONE = r"(Z|[+-][0-9]{2}:?[0-9]{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def truncate_utc(ts: Column | str, unit_micros: int) -> Column:
    """Instant truncated to a whole number of ``unit_micros`` since the epoch (UTC minute, hour, day)."""
    micros = F.floor(F.unix_micros(_col(ts)) / F.lit(unit_micros)) * F.lit(unit_micros)
    return F.timestamp_micros(micros.cast("long"))


def utc_minute(ts: Column | str) -> Column:
    return truncate_utc(ts, MICROS_PER_MINUTE)


def utc_hour(ts: Column | str) -> Column:
    return truncate_utc(ts, MICROS_PER_HOUR)


def _utc_text_to_timestamp(text: Column) -> Column:
    """Casts text that ends in an explicit zone to a timestamp; invalid values become NULL."""
    return text.try_cast("timestamp")


def parse_snapshot_time(hr: Column | str, captured_at: Column | str) -> Column:
    """Snapshot time of a poll document.

    ``HH:MM`` is placed on the UTC date the document was captured; a full
    ``YYYY-MM-DD[T ]HH:MM:SS`` date-time is taken as UTC; anything else,
    including ``24:61``, ``--:--`` and empty text, is NULL.
    """
    h = _col(hr)
    day_text = utc_date(captured_at).cast("string")
    on_capture_day = F.concat(day_text, F.lit(" "), h, F.lit(":00Z"))
    as_given = F.concat(F.regexp_replace(h, "T", " "), F.lit("Z"))
    return (
        F.when(h.rlike(CLOCK_MINUTE), _utc_text_to_timestamp(on_capture_day))
        .when(h.rlike(DATE_TIME), _utc_text_to_timestamp(as_given))
    )


def parse_utc_instant(text: Column | str) -> Column:
    """An ISO-8601 date-time read as UTC when it carries no zone; anything else is NULL."""
    t = _col(text)
    zoned = F.when(t.rlike(HAS_ZONE), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_INSTANT), _utc_text_to_timestamp(zoned))


# Capture stamp of a landing name: ``_YYYYMMDD_HHMMSS``.
NAME_STAMP = r"_([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{2})([0-9]{2})([0-9]{2})"


def capture_time_from_name(path: Column | str) -> Column:
    """Capture instant encoded in a landing name ``..._YYYYMMDD_HHMMSS...``, as UTC; NULL without one."""
    p = _col(path)
    part = [F.regexp_extract(p, NAME_STAMP, i) for i in range(1, 7)]
    text = F.concat(part[0], F.lit("-"), part[1], F.lit("-"), part[2], F.lit(" "),
                    part[3], F.lit(":"), part[4], F.lit(":"), part[5], F.lit("Z"))
    return F.when(p.rlike(NAME_STAMP), _utc_text_to_timestamp(text))


def clock_seconds(text: Column) -> Column:
    """Seconds since midnight of an ``HH:MM:SS`` time, which may pass 24:00; NULL in any other form."""
    part = [F.substring(text, k, 2).try_cast("int") for k in (1, 4, 7)]
    return F.when(text.rlike("^[0-9]{2}:[0-5][0-9]:[0-5][0-9]$"), part[0] * 3600 + part[1] * 60 + part[2])
