"""Service improvement recommendations in five categories, derived from the other analysis outputs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstop.analysis.access import SCORE_DECIMALS
from fairstop.analysis.timetable import get_exit_stops
from fairstop.operators.joins import lookup_join
from fairstop.operators.ranking import exact_median

SCORED_SERVICES = ("fqhc", "library", "park", "school", "subway")


class Category(NamedTuple):
    """The subject and score column names of a finding, and a message template formatted with both values."""

    subject: str
    score: str
    sentence: str


CATEGORIES = {
    1: Category(
        "route_id",
        "dependent_stops",
        "Run more buses on %s, which serves %.0f transit-dependent stops.",
    ),
    2: Category(
        "tract_id",
        "zero_vehicle_households",
        "Bring buses to tract %s, where %.0f households have no car.",
    ),
    3: Category(
        "stop_id",
        "frequency_lost",
        "Restore service at stop %s, which lost %.4f sightings per slot.",
    ),
    4: Category(
        "stop_id",
        "shortfall",
        "Bring essential services closer to stop %s, whose access is %.3f short.",
    ),
    5: Category(
        "tract_id",
        "interborough_commute_pct",
        "Link tract %s to other boroughs, where %.1f%% of it works.",
    ),
}


def frequency_needs(
    route_tiers: DataFrame, stop_routes: DataFrame, dependency: DataFrame
) -> DataFrame:
    """Find 'Low' tier routes that serve stops in transit-dependent tracts (category 1)."""
    dependent_stop_routes = stop_routes.join(
        dependency.filter("transit_dependent"), "stop_id", "left_semi"
    )
    counts = dependent_stop_routes.groupBy("route_id").agg(
        F.count("*").alias("dependent_stops")
    )
    return (
        route_tiers.filter("service_quality_tier = 'Low'")
        .drop("service_quality_tier")
        .join(counts, "route_id")
    )


def coverage_gaps(
    tracts: DataFrame,
    stop_tracts: DataFrame,
    frequencies: DataFrame,
    min_stops: int = 1,
) -> DataFrame:
    """Find transit-dependent tracts that have a geometry and fewer than `min_stops` stops in service (category 2)."""
    stops_by_tract = frequencies.join(stop_tracts, "stop_id").groupBy("tract_id")
    tract_service = stops_by_tract.agg(
        F.count("*").alias("stop_count"),
        F.expr("count_if(sightings > 0) AS in_service"),
    )
    return (
        tracts.filter("transit_dependent AND geometry IS NOT NULL")
        .join(tract_service, "tract_id", "left")
        .filter(F.expr("coalesce(in_service, 0)") < min_stops)
        .selectExpr(
            "tract_id",
            "coalesce(stop_count, 0) AS stop_count",
            "zero_vehicle_households",
        )
    )


def find_redesign_losses(changes: DataFrame) -> DataFrame:
    """Find stops that lost some or all of their service in the redesign (category 3)."""
    reduced_stops = changes.filter("verdict IN ('removed', 'decreased')")
    return reduced_stops.selectExpr(
        "stop_id", "frequency_before - frequency_after AS frequency_lost"
    )


def access_needs(overlay: DataFrame, scores: DataFrame, threshold: float) -> DataFrame:
    """Return flagged stops with their score shortfall and missing services (category 4)."""
    missing_services_sql = ", ".join(
        f"if({service}_count = 0, '{service}', NULL)" for service in SCORED_SERVICES
    )
    return (
        overlay.filter("flagged")
        .join(scores.drop("composite_score"), "stop_id")
        .select(
            "stop_id",
            "tract_id",
            F.round(threshold - F.col("composite_score"), SCORE_DECIMALS).alias(
                "shortfall"
            ),
            F.expr(f"array_compact(array({missing_services_sql})) AS missing_services"),
        )
    )


def get_outbound_routes(stop_routes: DataFrame, stops: DataFrame) -> DataFrame:
    """Return the routes that serve a stop outside the study area."""
    return (
        lookup_join(stop_routes, get_exit_stops(stops), "stop_id", "left_semi")
        .select("route_id")
        .distinct()
    )


def interborough_gaps(
    tracts: DataFrame, stop_tracts: DataFrame, stop_routes: DataFrame, stops: DataFrame
) -> DataFrame:
    """Find tracts with a geometry, an above-median interborough commute share and no outbound route (category 5)."""
    outbound_routes = get_outbound_routes(stop_routes, stops).withColumn(
        "leaves", F.lit(True)
    )
    tract_routes = lookup_join(
        stop_routes, stop_tracts.select("stop_id", "tract_id"), "stop_id", "inner"
    )
    tract_service = (
        lookup_join(
            tract_routes.select("tract_id", "route_id").distinct(),
            outbound_routes,
            "route_id",
        )
        .groupBy("tract_id")
        .agg(F.count("*").alias("route_count"), F.bool_or("leaves").alias("leaves"))
    )
    high_commute_tracts = tracts.filter(
        F.col("interborough_commute_pct")
        > exact_median(tracts, "interborough_commute_pct")
    )
    return (
        high_commute_tracts.filter("geometry IS NOT NULL")
        .join(tract_service, "tract_id", "left")
        .filter("leaves IS NULL")
        .selectExpr(
            "tract_id",
            "interborough_commute_pct",
            "coalesce(route_count, 0) AS route_count",
        )
    )


def build_recommendations_table(findings: Mapping[int, DataFrame]) -> DataFrame:
    """Union the findings of the given categories into the recommendations table."""

    def build_category_rows(category_id: int, df: DataFrame) -> DataFrame:
        category = CATEGORIES[category_id]
        scored = df.selectExpr(
            f"{category_id}L AS category",
            f"{category.subject} AS subject_id",
            f"double({category.score}) AS score",
        )
        return scored.withColumn(
            "recommendation", F.format_string(category.sentence, "subject_id", "score")
        )

    return reduce(
        DataFrame.union,
        (build_category_rows(category_id, df) for category_id, df in findings.items()),
    )
