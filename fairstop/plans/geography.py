"""Spatial joins and aggregations of stops, bus positions and census data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairstop.analysis import census, presence, timetable
from fairstop.plans.outputs import publish
from fairstop.schemas import CENSUS_TRACTS, TRACT_NTA
from fairstop.settings import DEFAULTS, Settings
from fairstop.study import Study


def build_census_tracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish each tract's indicators, transit-dependent flag and geometry; return the rows without the geometry."""
    return publish(
        census.tract_table(Study(spark, data_dir, settings).tracts),
        CENSUS_TRACTS,
        out_dir,
    ).drop("geometry")


def build_tract_nta(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the share of each tract's area in each neighbourhood, used to weight neighbourhood aggregates."""
    return publish(Study(spark, data_dir).overlaps, TRACT_NTA, out_dir)


def nta_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate households and tract indicators per neighbourhood, weighted by area overlap."""
    study = Study(spark, data_dir, settings)
    return census.aggregate_tracts_to_ntas(
        *study.layers("tracts", "overlaps"), study.read("nta_shapes")
    )


def stop_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the borough containing each feed stop, including stops outside the study area."""
    study = Study(spark, data_dir)
    stops_with_borough = timetable.with_borough(
        study.feed_stops.drop("stop_name"), study.borough_index
    )
    return stops_with_borough.select("stop_id", "feature_id", "borough")


def assign_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed stop's census tract and that tract's food access score."""
    study = Study(spark, data_dir)
    enriched = census.with_food_access(
        census.with_tract(study.feed_stops, study.tract_index), study.read("food_atlas")
    )
    return enriched.select("stop_id", "tract_id", "food_access_score")


def tract_bus_presence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the positions, buses, routes and served time slots in each census tract."""
    study = Study(spark, data_dir, settings)
    return presence.compute_tract_presence(
        study.positions, study.read("acs_tracts"), study.tract_index
    )


def route_borough_shares(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of each route's service in each borough, based on observed bus positions."""
    study = Study(spark, data_dir, settings)
    return presence.route_borough_shares(study.positions, study.borough_index)


def position_heat_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate positions, routes and headings on a 1/256-degree grid for a heat map."""
    return presence.build_heatmap_grid(Study(spark, data_dir, settings).positions)
