"""Time expressions. All of them work in UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from time import sleep

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_csv,
    unix_micros,
)

from ferryline.settings import POLL_INTERVAL

_DAY = timedelta(days=1)
_ISO_SECONDS_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
}


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def wait_until(moment: datetime) -> None:
    """Sleep until ``moment``, or return immediately if it has already passed."""
    sleep(max((moment - utc_now()).total_seconds(), 0))


def to_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to UTC. Naive datetimes are rejected because they depend on the machine's time zone."""
    if moment.tzinfo is None:
        raise ValueError(f"{moment} has no time zone")
    return moment.astimezone(timezone.utc)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to whole microseconds, the precision of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(moment: datetime) -> Column:
    """Return ``moment`` as a timestamp literal."""
    return lit(to_utc(moment))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to ``timestamp`` as elapsed time, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def floor_to_interval(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def next_poll_time(timestamp: Column | str) -> Column:
    """Return the first poll time at or after ``timestamp``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros + pmod(-epoch_micros, lit(to_micros(POLL_INTERVAL)))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the date in UTC. ``to_date`` would use the session time zone."""
    return date_from_unix_date(
        (unix_micros(floor_to_interval(timestamp, _DAY)) / to_micros(_DAY)).cast("int")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def format_iso_seconds(timestamp: Column | str) -> Column:
    """Text such as ``2025-04-01T00:00:00Z``. Unlike ``date_format``, ``to_csv`` takes a zone."""
    return to_csv(struct(timestamp), _ISO_SECONDS_OPTIONS)
