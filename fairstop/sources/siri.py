"""Parse raw SIRI vehicle-monitoring responses, one per route and poll.

Each body is parsed once, inside the JVM and without a shuffle, so the same code works for batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstop.functions.values import (
    evaluate_once,
    parse_finite_number,
    with_parsed_json,
)

# JSON paths to a response's vehicle activities, and the fields read from each. Only the first delivery is used.
# Leaf fields are strings because numbers may be quoted; VehicleRef is a variant to distinguish null from missing.
ACTIVITIES_PATH = "$.Siri.ServiceDelivery.VehicleMonitoringDelivery[0].VehicleActivity"
JOURNEY_PATH = "$.MonitoredVehicleJourney"
JOURNEY_SCHEMA = """struct<
    VehicleRef: variant,
    VehicleLocation: variant,
    DirectionRef: string,
    Bearing: string,
    MonitoredCall: struct<StopPointRef: string>>"""
LOCATION_SCHEMA = "struct<Latitude: string, Longitude: string>"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace `body` with its `activities` array and the poll's `outcome`.

    The outcome is 'failed' (missing or error status), 'malformed' (the body is not valid JSON),
    'empty' (no vehicle activities) or 'ok'.
    """
    parsed = with_parsed_json(
        responses, "_document", F.expr("CASE WHEN status < 400 THEN body END")
    )
    with_activities = parsed.withColumn(
        "activities", F.try_variant_get("_document", ACTIVITIES_PATH, "array<variant>")
    )
    outcome = F.expr("""CASE WHEN status IS NULL OR status >= 400 THEN 'failed'
                WHEN _document IS NULL THEN 'malformed'
                WHEN array_size(activities) > 0 THEN 'ok'
                ELSE 'empty' END""")
    return with_activities.withColumn("outcome", outcome).drop("body", "_document")


def parse_activities(responses: DataFrame) -> DataFrame:
    """Return one row per vehicle activity, or one row with a null `activity_index` for a response that has none.

    An activity that cannot be converted to a position gets a rejection `reason` and keeps its JSON in `activity`.
    """
    exploded = parse_responses(responses).selectExpr(
        "response_id",
        "route_id",
        "collected_at",
        "outcome",
        "posexplode_outer(activities) AS (activity_index, element)",
    )
    raw_journeys = exploded.withColumn(
        "given", F.try_variant_get("element", JOURNEY_PATH, "variant")
    )
    journeys = evaluate_once(
        raw_journeys, "journey", F.try_variant_get("given", "$", JOURNEY_SCHEMA)
    )
    reason = F.expr("""CASE WHEN activity_index IS NULL THEN NULL
                WHEN given IS NULL OR is_variant_null(given) THEN 'no_journey'
                WHEN journey.VehicleLocation IS NULL OR is_variant_null(journey.VehicleLocation) THEN 'no_location'
                WHEN journey.VehicleRef IS NULL THEN 'no_vehicle' END""")
    location = F.try_variant_get("journey.VehicleLocation", "$", LOCATION_SCHEMA)
    return journeys.withColumns({"reason": reason, "location": location}).select(
        "response_id",
        "activity_index",
        "route_id",
        F.expr("try_cast(journey.VehicleRef AS string) AS vehicle_id"),
        parse_finite_number(F.col("location.Latitude")).alias("latitude"),
        parse_finite_number(F.col("location.Longitude")).alias("longitude"),
        F.expr("journey.DirectionRef AS direction_ref"),
        F.expr("journey.MonitoredCall.StopPointRef AS next_stop_ref"),
        parse_finite_number(F.col("journey.Bearing")).alias("bearing"),
        "collected_at",
        "outcome",
        "reason",
        F.expr(
            "CASE WHEN reason IS NOT NULL THEN coalesce(to_json(element), 'null') END AS activity"
        ),
    )
