"""Plans that measure access to essential services from bus stops."""

from __future__ import annotations

from datetime import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairstop.analysis import access, amenities, journeys, timetable, walking
from fairstop.analysis.recommendations import SCORED_SERVICES
from fairstop.functions.geometry import compute_bounding_box, extract_vertices
from fairstop.plans.outputs import publish
from fairstop.schemas import AMENITIES, PROXIMITY_SCORES
from fairstop.session import run_concurrently
from fairstop.settings import DEFAULTS, Settings
from fairstop.study import Study


def load_amenities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all amenity layers as one table and return it with bounding boxes in place of geometry."""
    table = publish(
        amenities.build_amenity_table(Study(spark, data_dir).read("amenity_records")),
        AMENITIES,
        out_dir,
    )
    return table.withColumns(compute_bounding_box(extract_vertices())).drop(
        "point", "shape"
    )


def amenity_layer_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Audit each amenity layer's coverage, point geometry and recency, to decide whether to keep provisional layers."""
    study = Study(spark, data_dir)
    return amenities.audit_layers(
        study.read("amenity_records"), study.nta_index, settings.amenities_recent_from
    )


def stop_amenity_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every essential service within walking distance of each feed stop, with its distance."""
    study = Study(spark, data_dir)
    return access.stop_amenity_pairs(
        study.feed_stops, study.amenities, settings.walk_meters
    )


def nearest_amenities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distance from each feed stop to the nearest service of each type, even beyond walking distance."""
    study = Study(spark, data_dir)
    return access.nearest_amenities(
        study.feed_stops, study.amenities, settings.search_meters
    )


def amenity_bus_access(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the served stops and routes within walking distance of each essential service, including zero counts."""
    study = Study(spark, data_dir, settings)
    return access.compute_bus_access(
        *study.layers("amenities", "feed_stops", "stop_routes"), settings.walk_meters
    )


def street_walk_access(
    spark: SparkSession,
    data_dir: str,
    leg_meters: float = 150.0,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each served stop's street network distance to each service type and the count within walking distance."""
    study = Study(spark, data_dir, settings)
    stops, walkways = run_concurrently(
        spark,
        lambda: study.served_stops,
        lambda: walking.build_walkways(
            study.read("street_nodes"), study.read("street_segments")
        ),
    )
    return walking.compute_walk_access(
        stops, study.amenities, walkways, settings.walk_meters, leg_meters
    )


def travel_time_to_services(
    spark: SparkSession,
    data_dir: str,
    start: time = time(8),
    service_id: str = "Weekday",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the bus travel time from each served stop to each service type, including waits and transfers."""
    study = Study(spark, data_dir, settings)
    routes, trips, stop_times = study.schedule
    active_trips = timetable.select_trips(
        routes, trips.filter(F.col("service_id") == service_id), settings.routes
    )
    parsed_stop_times = journeys.parse_stop_times(
        stop_times, active_trips, study.served_stops
    )
    destinations = access.get_accessible_layers(
        study.served_stops, study.nearby_amenities
    )
    start_seconds = 3600 * start.hour + 60 * start.minute + start.second
    return journeys.compute_travel_times(
        parsed_stop_times,
        study.served_stops,
        destinations,
        SCORED_SERVICES,
        start_seconds,
    )


def build_proximity_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish each served stop's counts of nearby services, its food access and its weighted access score."""
    return publish(
        Study(spark, data_dir, settings).from_inputs().scores, PROXIMITY_SCORES, out_dir
    )


def score_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each stop's access score with its equal-weight score to measure sensitivity to the weights."""
    scores = Study(spark, data_dir, settings).scores
    return access.score_sensitivity(
        scores, settings.access_weights, settings.access_threshold
    )


def service_access(
    spark: SparkSession,
    data_dir: str,
    service_type: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each served stop's access by essential service type, optionally filtered to one `service_type`."""
    return access.service_access(Study(spark, data_dir, settings).scores, service_type)
