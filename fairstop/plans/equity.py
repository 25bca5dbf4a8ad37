"""Equity analysis of bus service and amenity access by transit dependency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairstop.analysis import equity
from fairstop.functions.geometry import compute_bounding_box, extract_vertices
from fairstop.jobs import maps
from fairstop.plans.outputs import resolve_output_dir
from fairstop.settings import DEFAULTS, Settings
from fairstop.study import Study


def equity_overlay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all served stops, flagging those that are both low-access and in a transit-dependent tract."""
    return Study(spark, data_dir, settings).overlay


def equity_threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the stops and tracts that would be flagged at each access threshold from 0 to 100%."""
    return equity.sweep_thresholds(Study(spark, data_dir, settings).overlay)


def equity_concentration(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("dependency",),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Measure the concentration of low-service, low-access stops by transit dependency or another grouping."""
    return equity.compute_concentration(
        *Study(spark, data_dir, settings).layers("overlay", "frequencies"), by
    )


def area_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the concentration of low-service, low-access stops per tract and neighbourhood, by transit dependency."""
    return equity.area_concentration(
        *Study(spark, data_dir, settings).layers("overlay", "frequencies", "overlaps")
    )


def neighborhood_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare neighbourhoods on frequency, access, and underserved stops in transit-dependent tracts."""
    study = Study(spark, data_dir, settings)
    return equity.build_scorecard(
        *study.layers("overlay", "frequencies", "overlaps"), study.read("nta_shapes")
    )


def service_inequality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the level and inequality of stop frequency inside and outside transit-dependent tracts."""
    return equity.compute_frequency_inequality(
        *Study(spark, data_dir, settings).layers("frequencies", "dependency")
    )


def redesign_equity_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the impact of the network redesign on stops in transit-dependent tracts."""
    study = Study(spark, data_dir, settings)
    return equity.compute_redesign_impact(study.redesign_changes, study.dependency)


def tract_walk_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each tract's walking-distance coverage by stops with observed service.

    Also reports the number of zero-vehicle households outside that coverage.
    """
    study = Study(spark, data_dir, settings)
    tracts, tract_index, frequencies = study.layers(
        "tracts", "tract_index", "frequencies"
    )
    observed_stops = study.feed_stops.join(
        frequencies.filter("sightings > 0"), "stop_id", "left_semi"
    )
    return equity.compute_walk_coverage(
        tracts, tract_index, observed_stops, settings.walk_meters
    )


def export_overlay_map(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export transit-dependent tracts and scored stops as GeoJSON, then read it back and summarize each feature."""
    study = Study(spark, data_dir, settings)
    map_dir = f"{resolve_output_dir(spark, out_dir)}/overlay_map"
    maps.export_overlay(*study.layers("tracts", "overlay", "stop_tracts"), map_dir)
    geometry_stats = {
        "vertex_count": F.array_size(extract_vertices()),
        **compute_bounding_box(extract_vertices()),
    }
    features = maps.read_overlay(spark, map_dir).withColumns(geometry_stats)
    return features.select(
        "layer",
        "feature_key",
        "vertex_count",
        "min_lon",
        "min_lat",
        "composite_score",
        "flagged",
    )
