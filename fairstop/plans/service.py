"""Service level metrics for routes, stops and buses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairstop.analysis import delivery, estimates, service, timetable
from fairstop.plans.outputs import resolve_output_dir
from fairstop.schemas import FLEET_SKETCHES
from fairstop.settings import DEFAULTS, Settings
from fairstop.sources.tables import StoredTable
from fairstop.study import Study


def route_overview(
    spark: SparkSession,
    data_dir: str,
    tier: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each route's bus count and service tier, filtered by `tier` if given."""
    study = Study(spark, data_dir, settings)
    return service.route_overview(study.positions, study.routes, tier)


def route_activity(
    spark: SparkSession,
    data_dir: str,
    route: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return a gap-filled time series of bus counts at 15-minute intervals, filtered by `route` if given."""
    return service.route_activity(Study(spark, data_dir, settings).positions, route)


def hourly_service_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each route's mean bus count by local hour, separately for weekdays and weekends."""
    return service.compute_hourly_profile(
        Study(spark, data_dir, settings).positions, settings.time_zone
    )


def stop_frequency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the observed frequency of approaching buses and the service tier for each served stop."""
    return Study(spark, data_dir, settings).frequencies


def direction_frequency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute frequency per route, direction and stop."""
    return service.direction_frequency(Study(spark, data_dir, settings).positions)


def stop_sighting_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the time between sightings of approaching buses at each stop."""
    return service.compute_sighting_gaps(Study(spark, data_dir, settings).positions)


def scheduled_vs_observed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the timetable with the real-time feed to find unobserved scheduled stops and unscheduled service."""
    study = Study(spark, data_dir, settings)
    return service.scheduled_vs_observed(
        timetable.get_scheduled_stop_times(*study.schedule, settings.routes),
        study.positions,
    )


def scheduled_headways(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute scheduled headways at each stop, since 15-minute polling is too coarse to measure them."""
    return timetable.scheduled_headways(
        *Study(spark, data_dir).schedule, settings.routes
    )


def daily_service_delivery(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the scheduled and observed number of buses in service per route and day."""
    study = Study(spark, data_dir, settings)
    routes, trips, stop_times = study.schedule
    selected_trips = timetable.select_trips(routes, trips, settings.routes)
    return delivery.compute_daily_delivery(
        selected_trips, stop_times, study.positions, settings.time_zone
    )


def bus_bunching(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how often each route's buses bunch, which makes service worse than its frequency suggests."""
    return service.compute_bunching(Study(spark, data_dir, settings).positions)


def vehicle_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize each bus's positions into continuous runs on a single route."""
    return service.vehicle_runs(Study(spark, data_dir, settings).positions)


def approx_fleet_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store a distinct-count sketch of buses per route and day, and estimate fleet sizes from the sketches alone."""
    sketch_table = StoredTable.under(
        spark, resolve_output_dir(spark, out_dir), FLEET_SKETCHES
    )
    sketch_table.rebuild_partitions(
        estimates.build_fleet_sketches(Study(spark, data_dir, settings).positions)
    )
    return estimates.estimate_fleet_sizes(sketch_table.read())


def approx_gap_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate quantiles of the time between bus sightings at each route's stops."""
    return estimates.estimate_headway_quantiles(
        Study(spark, data_dir, settings).positions
    )


def approx_daily_stop_tiers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign a service tier to each stop and day using approximate cut points."""
    return estimates.assign_daily_stop_tiers(Study(spark, data_dir, settings).positions)
