"""Event-time parsing and the UTC keys derived from it.

Spark's own timestamp parsing is lenient (a bare date or time parses) and
date/hour extraction follows the session time zone. Here an event time is
accepted only in the strict form YYYY-MM-DDTHH:MM:SS[.f{1,9}](Z|+HH:MM|-HH:MM)
naming a real calendar instant, and every key is computed from the instant's
epoch microseconds, so no result depends on the session zone or on
daylight-saving gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted event-time shape; \z anchors at the very end of the text.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"

# Parses 1 to 9 optional fraction digits; XXX takes Z or +HH:MM / -HH:MM.
_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"
_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def iso_instant(text: Column) -> Column:
    """Parse strict ISO-8601 text to a TIMESTAMP instant, else NULL.

    Fraction digits beyond microseconds are dropped, not rounded. Impossible
    calendar values (30 February, hour 24, offset +25:00) give NULL.
    """
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text, F.lit(_PATTERN)))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of an instant in UTC, whatever the session zone."""
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(_DAY_US)) / F.lit(_HOUR_US)).cast("int")


def date_label(ts: Column) -> Column:
    """Bronze folder label for the date: 'yyyy-MM-dd', or 'unknown'."""
    return F.coalesce(utc_date(ts).cast("string"), F.lit("unknown"))


def hour_label(ts: Column) -> Column:
    """Bronze folder label for the hour: '00'..'23', or 'unknown'."""
    return F.coalesce(F.lpad(utc_hour(ts).cast("string"), 2, "0"), F.lit("unknown"))


def folder_path(topic: Column, date: Column, hour: Column) -> Column:
    """Relative bronze folder of a message: topic=…/date=…/hour=…/."""
    return F.format_string("topic=%s/date=%s/hour=%s/", topic, date, hour)


def iso_format(ts: Column) -> Column:
    """Format an instant in UTC as yyyy-MM-ddTHH:mm:ss[.ffffff]Z.

    The six fraction digits appear only when the microseconds are not zero.
    """
    us = F.unix_micros(ts)
    day_us = F.pmod(us, F.lit(_DAY_US))
    micros = F.pmod(us, F.lit(1_000_000))
    secs = F.floor(day_us / F.lit(1_000_000))
    clock = F.format_string(
        "%sT%02d:%02d:%02d",
        utc_date(ts).cast("string"),
        F.floor(secs / 3600),
        F.floor(F.pmod(secs, F.lit(3600)) / 60),
        F.pmod(secs, F.lit(60)),
    )
    fraction = F.when(micros != 0, F.format_string(".%06d", micros)).otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(clock, fraction, F.lit("Z")))
