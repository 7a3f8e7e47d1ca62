"""Event-time parsing and formatting for tick timestamps.

Tick times are ISO-8601 text. Text without an offset means UTC; a ``Z`` or a
``+HH:MM`` offset is honoured. Anything else (``x``, empty text, ``N/A``,
impossible dates) parses to null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted tick time shapes: date, 'T', time, optional fraction of up to six
# digits, optional 'Z' or +HH:MM / -HH:MM offset.
ISO_TICK_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})$"
MICROS_PER_DAY = 86_400_000_000


def event_time(text: Column) -> Column:
    """Parse tick time text into a UTC timestamp; null when unparsable.

    Zoneless text gets an explicit ``Z`` so the result does not depend on the
    session time zone.
    """
    zoned = F.when(text.rlike(HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_TICK_TIME), F.try_to_timestamp(zoned))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def iso_micros(ts: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss.ffffff`` (session zone, UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
