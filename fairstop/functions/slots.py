"""Time arithmetic on polling slots.

Every route is polled once per *slot*, a 15-minute interval aligned to UTC. Slots are represented by their index
since the Unix epoch, so nothing here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_MINUTES = 15
SLOT_SECONDS = 60 * SLOT_MINUTES
SLOTS_PER_HOUR = 60 // SLOT_MINUTES
SLOTS_PER_DAY = 24 * SLOTS_PER_HOUR


def to_slot(timestamp: Column | str = "collected_at") -> Column:
    """Return the index of the slot containing `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / SLOT_SECONDS)


def slot_start(slot: Column) -> Column:
    """Return the start timestamp of `slot`."""
    return F.timestamp_seconds(slot * SLOT_SECONDS)


def slot_hour(slot: Column) -> Column:
    """Return the hour containing `slot`, as hours since the epoch."""
    return F.floor(slot / SLOTS_PER_HOUR)


def hour_start(epoch_hour: Column) -> Column:
    """Return the start timestamp of an hour given as hours since the epoch."""
    return slot_start(epoch_hour * SLOTS_PER_HOUR)


def slot_day(slot: Column) -> Column:
    """Return the UTC day containing `slot`, as days since the epoch."""
    return F.floor(slot / SLOTS_PER_DAY)


def slot_date(slot: Column) -> Column:
    """Return the UTC date of `slot`."""
    return F.date_from_unix_date(slot_day(slot).cast("int"))


def utc_date(timestamp: Column | str = "collected_at") -> Column:
    """Return the UTC date of `timestamp`."""
    return slot_date(to_slot(timestamp))


def slot_local_time(slot: Column, time_zone: str) -> Column:
    """Return the start of `slot` as local time in `time_zone`, accounting for daylight saving time."""
    utc_time = F.timestamp_add(
        "MINUTE", slot * SLOT_MINUTES, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_time)


def day_type(local_time: Column) -> Column:
    """Return 'weekend' for Saturday and Sunday, otherwise 'weekday'."""
    return F.when(F.weekday(local_time) >= 5, "weekend").otherwise("weekday")
