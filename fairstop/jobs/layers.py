"""Build the amenity, tract and proximity tables from raw source files in their published formats."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairstop.analysis import access, amenities, census, equity
from fairstop.schemas import (
    AMENITIES,
    CENSUS_TRACTS,
    PROXIMITY_SCORES,
    UNREADABLE_RECORDS,
)
from fairstop.session import allow_duplicate_json_keys, run_concurrently
from fairstop.settings import DEFAULTS, Settings
from fairstop.sources.delimited import read_csv
from fairstop.sources.geojson import TRACT_PROPERTIES, read_features
from fairstop.sources.records import ParsedRecords, quarantine_unreadable
from fairstop.sources.scratch import materialize
from fairstop.sources.tables import StoredTable

LIBRARY_COLUMNS = {
    "amenity_id": "bigint",
    "name": "string",
    "latitude": "string",
    "longitude": "string",
}
ESTIMATE_COLUMNS = {
    "tract_id": "string",
    "median_income": "bigint",
    **{
        name: "bigint"
        for count_cols in census.PERCENTAGES.values()
        for name in count_cols
    },
}
FOOD_COLUMNS = {"tract_id": "string", "food_access_score": "double"}


@dataclass(frozen=True)
class LayerFiles:
    """File or directory path for each source. `amenities` is keyed by the layer names in `amenities.SOURCE_LAYERS`.

    The library, census `estimates` and `food` access sources are CSV; all others are GeoJSON.
    """

    amenities: Mapping[str, str]
    estimates: str
    tract_shapes: str
    food: str


def build_layers(
    stops: DataFrame, sources: LayerFiles, out_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the amenity, census tract and proximity score tables under `out_dir` for the served `stops`.

    Returns the written scores with each stop's tract and transit-dependency flag. Malformed records and amenities
    without a valid location do not fail the job; they are quarantined, overwriting the unreadable records table.
    """
    spark = stops.sparkSession
    allow_duplicate_json_keys(spark)
    estimates, shapes, food, *amenity_layers = run_concurrently(
        spark,
        partial(read_csv, spark, sources.estimates, ESTIMATE_COLUMNS),
        partial(
            read_features, spark, sources.tract_shapes, TRACT_PROPERTIES, key="tract_id"
        ),
        partial(read_csv, spark, sources.food, FOOD_COLUMNS),
        *(
            partial(_read_amenities, spark, layer, path)
            for layer, path in sources.amenities.items()
        ),
    )
    quarantine_unreadable(
        [estimates, shapes, food, *amenity_layers],
        f"{out_dir}/{UNREADABLE_RECORDS.name}",
    )

    def write_and_count_amenities() -> DataFrame:
        eligible = amenities.filter_eligible_amenities(
            reduce(DataFrame.unionByName, (parsed.rows for parsed in amenity_layers))
        )
        table = StoredTable.under(spark, out_dir, AMENITIES).replace(
            eligible.distinct()
        )
        return materialize(
            access.count_nearby_amenities(stops, table, settings.walk_meters)
        )

    def write_tracts_and_assign_stops() -> tuple[DataFrame, DataFrame]:
        estimates_with_shapes = estimates.rows.distinct().join(
            shapes.rows.dropDuplicates(["tract_id"]), "tract_id", "left"
        )
        indicators = materialize(census.compute_tract_indicators(estimates_with_shapes))
        flagged = census.with_transit_dependency(
            indicators, settings.area_median_income, settings.zero_vehicle_cutoff
        )
        table = StoredTable.under(spark, out_dir, CENSUS_TRACTS).replace(
            census.tract_table(flagged)
        )
        return table, materialize(
            census.with_tract(stops, census.index_tract_table(table))
        )

    nearby_counts, (tracts, stops_with_tract) = run_concurrently(
        spark, write_and_count_amenities, write_tracts_and_assign_stops
    )
    stops_with_food_access = census.with_food_access(
        stops_with_tract, food.rows.distinct()
    )
    scores = access.proximity_scores(
        stops_with_food_access, nearby_counts, settings.access_weights
    )
    stored_scores = StoredTable.under(spark, out_dir, PROXIMITY_SCORES).replace(scores)
    return equity.get_stop_dependency(stops_with_tract, tracts).join(
        stored_scores, "stop_id"
    )


def _read_amenities(spark: SparkSession, layer: str, path: str) -> ParsedRecords:
    if layer == "library":
        source = read_csv(spark, path, LIBRARY_COLUMNS)
        rows = source.rows.selectExpr(
            "amenity_id", "to_json(struct(*)) AS attributes", "string(NULL) AS geometry"
        )
    else:
        source = read_features(spark, path, {"amenity_id": "bigint"}, key="amenity_id")
        rows = source.rows
    location_error = F.struct(
        F.lit(path).alias("file"),
        F.lit("no_place").alias("reason"),
        F.col("attributes").alias("record"),
    )
    located = amenities.with_location(rows.withColumn("layer", F.lit(layer)))
    validated = ParsedRecords.split(
        located.withColumn(
            "_problem", F.when(F.isnull("geometry_type"), location_error)
        ),
        path,
    )
    return ParsedRecords(
        validated.rows,
        source.unreadable.union(validated.unreadable),
        source.n_unreadable + validated.n_unreadable,
    )
