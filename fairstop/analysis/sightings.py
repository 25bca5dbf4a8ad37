"""Helpers for counting sightings, the base unit of the service metrics.

A *sighting* is one vehicle observed in one time slot. Counting sightings rather than rows keeps duplicates
from retried inserts and repeated polls out of the metrics. Polling every 15 minutes misses most arrivals, so
the resulting frequencies are only useful for comparing stops; they are not headways.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairstop.functions.slots import to_slot
from fairstop.functions.values import normalize_stop_id


def with_slot(positions: DataFrame) -> DataFrame:
    """Add the `slot` in which each row was collected."""
    return positions.withColumn("slot", to_slot())


def get_stop_approaches(positions: DataFrame) -> DataFrame:
    """Filter to positions with a non-null vehicle and next stop, and add `slot` and `stop_id`."""
    valid_positions = positions.filter(
        "vehicle_id IS NOT NULL AND next_stop_ref IS NOT NULL"
    )
    return valid_positions.withColumns(
        {"slot": to_slot(), "stop_id": normalize_stop_id()}
    )


def count_sightings() -> Column:
    """Count distinct (`vehicle_id`, `slot`) pairs as `sightings`. Rows with a null `vehicle_id` are ignored."""
    return F.count_distinct("vehicle_id", "slot").alias("sightings")


def get_observed_slots(positions: DataFrame) -> DataFrame:
    """Return the distinct slots that contain any position (at most 96 rows per day)."""
    return positions.select(to_slot().alias("slot")).distinct()


def sightings_per_slot(positions: DataFrame) -> Column:
    """Divide `sightings` by the number of slots observed in `positions`, so outages do not lower the frequency."""
    slot_count = get_observed_slots(positions).agg(F.count("*")).scalar()
    return F.coalesce(F.try_divide("sightings", slot_count), F.lit(0.0)).alias(
        "frequency"
    )
