"""Transit dependency indicators for census tracts, and their aggregation to neighbourhoods (NTAs)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstop.functions.geometry import with_geometry
from fairstop.operators.containment import PolygonIndex
from fairstop.operators.joins import lookup_join
from fairstop.operators.overlay import compute_area_shares
from fairstop.operators.ranking import exact_median
from fairstop.operators.sizing import repartition_if_small
from fairstop.schemas import CENSUS_TRACTS

# Maps each percentage column to its numerator and denominator columns.
PERCENTAGES = {
    "zero_vehicle_pct": ("zero_vehicle_households", "households"),
    "housing_cost_burden_pct": ("burdened_households", "renter_households"),
    "interborough_commute_pct": ("outbound_workers", "workers"),
}
INDICATORS = ("median_income", *PERCENTAGES)

# Affordable-housing thresholds: low income as a percentage of the area median, and a high cost burden.
LOW_INCOME_PCT = 80
HIGH_BURDEN_PCT = 30

MIN_OVERLAP = 1e-6


def compute_tract_indicators(acs: DataFrame) -> DataFrame:
    """Add the percentage columns to census estimates. A negative income is a suppression code and becomes null."""
    percentage_columns = {
        name: F.expr(
            f"CASE WHEN {denominator} > 0 THEN 100D * {numerator} / {denominator} END"
        )
        for name, (numerator, denominator) in PERCENTAGES.items()
    }
    income = F.expr("CASE WHEN median_income >= 0 THEN double(median_income) END")
    return acs.withColumns({"median_income": income, **percentage_columns})


def with_transit_dependency(
    tracts: DataFrame,
    area_median_income: float,
    zero_vehicle_cutoff: float | None = None,
) -> DataFrame:
    """Add `transit_dependent`: a high share of zero-vehicle households, low income and high housing costs.

    The share must exceed `zero_vehicle_cutoff` percent, which defaults to the median across tracts. The flag uses
    three-valued logic: false if any condition is false, otherwise null if any condition is null.
    """
    if zero_vehicle_cutoff is None:
        zero_vehicle_cutoff = exact_median(tracts, "zero_vehicle_pct")
    return tracts.withColumn(
        "transit_dependent",
        (F.col("zero_vehicle_pct") > zero_vehicle_cutoff)
        & (F.col("median_income") < area_median_income * LOW_INCOME_PCT / 100)
        & (F.col("housing_cost_burden_pct") > HIGH_BURDEN_PCT),
    )


def tract_table(tracts: DataFrame) -> DataFrame:
    """Build the census tracts table, with indicators, the dependency flag and parsed geometry."""
    return CENSUS_TRACTS.conform(
        with_geometry(tracts).withColumnRenamed("shape", "geometry")
    )


def build_polygon_index(features: DataFrame, key: str) -> PolygonIndex:
    """Build a polygon index from features with a `key` column and GeoJSON `geometry`."""
    return PolygonIndex.build(
        with_geometry(repartition_if_small(features.select(key, "geometry"))), key
    )


def index_tract_table(tracts: DataFrame) -> PolygonIndex:
    """Build a polygon index from the parsed geometry of a census tracts table."""
    return PolygonIndex.build(
        repartition_if_small(tracts.selectExpr("tract_id", "geometry AS shape")),
        "tract_id",
    )


def with_tract(stops: DataFrame, tract_index: PolygonIndex) -> DataFrame:
    """Return each stop's id, coordinates and `tract_id`. A stop on a shared boundary gets the smallest tract id."""
    return tract_index.locate(
        stops.select("stop_id", "latitude", "longitude"), include_outline=True
    )


def with_food_access(stop_tracts: DataFrame, food_atlas: DataFrame) -> DataFrame:
    """Add the tract-level `food_access_score` to each stop."""
    return lookup_join(
        stop_tracts, food_atlas.select("tract_id", "food_access_score"), "tract_id"
    )


def tract_overlaps(acs: DataFrame, ntas: DataFrame) -> DataFrame:
    """Return the fraction (0 to 1) of each tract's area that lies in each neighbourhood it overlaps."""
    tracts = with_geometry(repartition_if_small(acs.select("tract_id", "geometry")))
    neighbourhoods = with_geometry(
        repartition_if_small(
            ntas.selectExpr("struct(nta_code, nta_name) AS nta", "geometry")
        )
    )
    shares = compute_area_shares(tracts, "tract_id", neighbourhoods, "nta").filter(
        F.col("share") >= MIN_OVERLAP
    )
    return shares.selectExpr("tract_id", "nta.*", "share AS overlap_pct")


def aggregate_tracts_to_ntas(
    tracts: DataFrame, overlaps: DataFrame, ntas: DataFrame
) -> DataFrame:
    """Aggregate tracts to neighbourhoods: households are apportioned by area, indicators are area-weighted means."""
    tract_metrics = tracts.select(
        "tract_id", "households", "transit_dependent", *INDICATORS
    )
    nta_metrics = (
        lookup_join(overlaps, tract_metrics, "tract_id", "inner")
        .groupBy("nta_code")
        .agg(
            F.count("*").alias("tract_count"),
            F.expr("sum(overlap_pct * households) AS households"),
            F.expr(
                "sum(overlap_pct * households) FILTER (WHERE transit_dependent) AS dependent_households"
            ),
            *(
                F.expr(
                    f"sum(overlap_pct * {name}) / sum(overlap_pct) FILTER (WHERE {name} IS NOT NULL) AS {name}"
                )
                for name in INDICATORS
            ),
        )
    )
    all_ntas = ntas.select("nta_code", "nta_name").join(nta_metrics, "nta_code", "left")
    return all_ntas.fillna(0, ["tract_count", "households", "dependent_households"])
