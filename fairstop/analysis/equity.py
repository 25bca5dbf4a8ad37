"""Equity metrics for bus service and amenity access in transit-dependent areas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairstop.analysis.access import (
    SCORE_DECIMALS,
    is_below_threshold,
    filter_geolocated_stops,
)
from fairstop.functions.geometry import (
    compute_bounding_box,
    make_point,
    extract_vertices,
    with_geometry,
)
from fairstop.operators.containment import PolygonIndex
from fairstop.operators.joins import lookup_join
from fairstop.operators.proximity import PlaceIndex
from fairstop.operators.ranking import (
    compute_distribution,
    gini_of_distribution,
    median_of_distribution,
)
from fairstop.operators.sizing import repartition_if_small
from fairstop.sources.scratch import materialize

THRESHOLD_PERCENTS = range(0, 101, 5)
# About one sample point every 100 m.
SAMPLE_POINTS_PER_DEGREE = 1024


def get_stop_dependency(stop_tracts: DataFrame, tracts: DataFrame) -> DataFrame:
    """Return each stop's tract and that tract's `transit_dependent` flag."""
    flags = tracts.select("tract_id", "transit_dependent")
    return lookup_join(stop_tracts.select("stop_id", "tract_id"), flags, "tract_id")


def overlay(
    scores: DataFrame, stop_dependency: DataFrame, threshold: float
) -> DataFrame:
    """Set `flagged` for stops that are both low-access and in a transit-dependent tract. Nulls count as false."""
    stops = scores.join(stop_dependency, "stop_id", "left")
    return stops.select(
        "stop_id",
        "tract_id",
        "composite_score",
        "transit_dependent",
        is_below_threshold("composite_score", threshold).alias("low_access"),
    ).withColumn("flagged", F.expr("coalesce(low_access AND transit_dependent, false)"))


def sweep_thresholds(overlay_stops: DataFrame) -> DataFrame:
    """Count low-access stops, flagged stops and flagged tracts at every threshold in a single pass."""
    scored = overlay_stops.withColumn(
        "score", F.round("composite_score", SCORE_DECIMALS)
    )
    by_tract = scored.groupBy("tract_id", "transit_dependent").agg(
        *(
            F.expr(f"count_if(score < {percent} / 100) AS below_{percent}")
            for percent in THRESHOLD_PERCENTS
        )
    )
    threshold_structs_sql = ", ".join(
        f"""struct({percent} AS threshold_pct,
                   coalesce(sum(below_{percent}), 0) AS low_access_stops,
                   coalesce(sum(if(transit_dependent, below_{percent}, 0)), 0) AS flagged_stops,
                   count_if(transit_dependent AND below_{percent} > 0) AS flagged_tracts)"""
        for percent in THRESHOLD_PERCENTS
    )
    return by_tract.selectExpr(
        f"array({threshold_structs_sql}) AS settings"
    ).selectExpr("inline(settings)")


def compute_concentration(
    overlay_stops: DataFrame,
    frequencies: DataFrame,
    group_by: Sequence[str] = ("dependency",),
) -> DataFrame:
    """Compute each group's share of underserved (low-access, low-service) stops and its ratio to the overall share.

    `group_by` accepts columns of `overlay_stops` and the derived `dependency` column.
    """
    group_counts = materialize(
        overlay_stops.join(frequencies, "stop_id", "left")
        .select("*", _dependency_group_column())
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("stop_count"),
            F.expr(
                "count_if(low_access AND service_quality_tier = 'Low') AS underserved_stops"
            ),
        )
    )
    return _with_concentration_ratio(
        group_counts.withColumn(
            "underserved_share", F.expr("underserved_stops / stop_count")
        ),
        group_counts,
    )


def area_concentration(
    overlay_stops: DataFrame, frequencies: DataFrame, overlaps: DataFrame
) -> DataFrame:
    """Compute concentration per dependency group for each tract and, weighted by area overlap, each neighbourhood."""
    tract_concentration = compute_concentration(
        overlay_stops, frequencies, ["tract_id", "dependency"]
    )
    tract_level = tract_concentration.filter("tract_id IS NOT NULL").selectExpr(
        "*", "'tract' AS level", "tract_id AS area_id", "1D AS weight"
    )
    nta_level = tract_concentration.join(overlaps, "tract_id").selectExpr(
        *tract_concentration.columns, "'nta'", "nta_code", "overlap_pct"
    )
    areas = (
        tract_level.union(nta_level)
        .groupBy("level", "area_id", "dependency")
        .agg(
            F.expr("sum(weight * stop_count) AS stop_weight"),
            F.expr("sum(weight * underserved_stops) AS underserved_weight"),
        )
    )
    return _with_concentration_ratio(
        areas.withColumn(
            "underserved_share", F.expr("underserved_weight / stop_weight")
        ),
        tract_concentration,
    )


def build_scorecard(
    overlay_stops: DataFrame,
    frequencies: DataFrame,
    overlaps: DataFrame,
    ntas: DataFrame,
) -> DataFrame:
    """Aggregate frequency, access and priority stops per neighbourhood, weighting each stop by its tract's overlap."""
    by_tract = (
        overlay_stops.join(frequencies, "stop_id")
        .groupBy("tract_id")
        .agg(
            F.count("*").alias("stops"),
            F.count("composite_score").alias("scored"),
            F.sum("frequency").alias("frequency"),
            F.sum("composite_score").alias("access"),
            F.expr("count_if(flagged AND service_quality_tier = 'Low') AS priority"),
        )
    )
    nta_metrics = (
        overlaps.join(by_tract, "tract_id")
        .groupBy("nta_code")
        .agg(
            F.expr("sum(overlap_pct * stops) AS stop_weight"),
            F.expr(
                "sum(overlap_pct * frequency) / sum(overlap_pct * stops) AS mean_frequency"
            ),
            F.expr(
                "try_divide(sum(overlap_pct * access), sum(overlap_pct * scored)) AS mean_access"
            ),
            F.expr("sum(overlap_pct * priority) AS priority_weight"),
        )
    )
    all_ntas = ntas.select("nta_code", "nta_name").join(nta_metrics, "nta_code", "left")
    return all_ntas.fillna(0, ["stop_weight", "priority_weight"])


def compute_frequency_inequality(
    frequencies: DataFrame, stop_dependency: DataFrame
) -> DataFrame:
    """Compute the mean, median and Gini coefficient of stop frequency, per dependency group and for 'all' stops."""
    stops = frequencies.join(stop_dependency, "stop_id", "left")
    group_frequencies = stops.select(
        "frequency",
        F.explode(F.array(_dependency_group_column(), F.lit("all"))).alias(
            "dependency"
        ),
    )
    return (
        compute_distribution(group_frequencies, F.col("frequency"), ["dependency"])
        .groupBy("dependency")
        .agg(
            F.sum("ties").alias("stop_count"),
            F.expr("sum(value * ties) / sum(ties) AS mean_frequency"),
            median_of_distribution().alias("median_frequency"),
            gini_of_distribution().alias("gini"),
        )
    )


def compute_redesign_impact(
    changes: DataFrame, stop_dependency: DataFrame
) -> DataFrame:
    """Count stops that gained or lost service in a redesign, with mean frequencies, per dependency group."""
    return (
        changes.join(stop_dependency, "stop_id", "left")
        .groupBy(_dependency_group_column())
        .agg(
            F.count("*").alias("stop_count"),
            F.expr("count_if(verdict IN ('added', 'increased')) AS gained_stops"),
            F.expr("count_if(verdict IN ('removed', 'decreased')) AS lost_stops"),
            F.avg("frequency_before").alias("mean_before"),
            F.avg("frequency_after").alias("mean_after"),
        )
    )


def compute_walk_coverage(
    tracts: DataFrame,
    tract_index: PolygonIndex,
    stops: DataFrame,
    radius_meters: float,
    points_per_degree: int = SAMPLE_POINTS_PER_DEGREE,
) -> DataFrame:
    """Estimate each tract's share of area within `radius_meters` of a stop, and the zero-vehicle households beyond it.

    The area is sampled on a regular grid, and households are assumed to be uniformly distributed. A tract too small
    to contain a grid point is sampled at its first vertex. A tract without geometry gets nulls.
    """

    def explode_grid_indices(min_column: str, max_column: str) -> Column:
        return F.explode(
            F.expr(
                f"sequence(floor({min_column} * {points_per_degree}), floor({max_column} * {points_per_degree}))"
            )
        )

    bounding_boxes = with_geometry(
        repartition_if_small(tracts.select("tract_id", "geometry"))
    ).withColumns(compute_bounding_box(extract_vertices()))
    grid = bounding_boxes.withColumn(
        "y", explode_grid_indices("min_lat", "max_lat")
    ).withColumn("x", explode_grid_indices("min_lon", "max_lon"))
    candidate_points = grid.selectExpr(
        "tract_id AS owner",
        f"(y + 0.5D) / {points_per_degree} AS latitude",
        f"(x + 0.5D) / {points_per_degree} AS longitude",
    )
    contained_points = materialize(
        tract_index.matches(candidate_points, include_outline=True)
        .filter("owner = tract_id")
        .drop("owner")
    )
    unsampled_tracts = with_geometry(
        tracts.join(
            contained_points.select("tract_id").distinct(), "tract_id", "left_anti"
        )
    )
    fallback_points = unsampled_tracts.filter("shape IS NOT NULL").select(
        extract_vertices()[0][1], extract_vertices()[0][0], "tract_id"
    )
    sample_points = contained_points.union(fallback_points)
    stop_index = PlaceIndex.build(
        filter_geolocated_stops(stops).select(make_point().alias("point")).distinct(),
        radius_meters,
    )
    covered_counts = (
        stop_index.near_a_point(sample_points)
        .groupBy("tract_id")
        .agg(F.count("*").alias("reached"))
    )
    return (
        tracts.join(sample_points.groupBy("tract_id").count(), "tract_id", "left")
        .join(covered_counts, "tract_id", "left")
        .selectExpr(
            "tract_id",
            "transit_dependent",
            "coalesce(reached, 0) / count AS covered_share",
            "(1 - covered_share) * zero_vehicle_households AS carless_households_beyond_walk",
        )
    )


def _with_concentration_ratio(shares: DataFrame, stop_counts: DataFrame) -> DataFrame:
    overall_share = stop_counts.selectExpr(
        "sum(underserved_stops) / sum(stop_count)"
    ).scalar()
    return shares.withColumn(
        "concentration_ratio", F.try_divide("underserved_share", overall_share)
    )


def _dependency_group_column() -> Column:
    group_sql = "CASE transit_dependent WHEN true THEN 'dependent' WHEN false THEN 'not_dependent' ELSE 'unknown' END"
    return F.expr(group_sql).alias("dependency")
