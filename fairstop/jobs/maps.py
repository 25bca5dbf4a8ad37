"""Load boundary files and export the overlay map."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fairstop.analysis import maps
from fairstop.functions.geometry import with_geometry
from fairstop.schemas import MAP_SHAPES
from fairstop.session import run_concurrently
from fairstop.sources.geojson import (
    BOROUGH_PROPERTIES,
    NTA_PROPERTIES,
    TRACT_PROPERTIES,
    read_features,
    write_features,
)
from fairstop.sources.records import quarantine_unreadable
from fairstop.sources.tables import StoredTable

MARKER_PROPERTIES = {
    "stop_id": "string",
    "composite_score": "double",
    "flagged": "boolean",
}


def load_map_layers(
    spark: SparkSession,
    boroughs_path: str,
    ntas_path: str,
    tracts_path: str,
    target: str,
) -> DataFrame:
    """Overwrite the shape table at `target` with the features from three GeoJSON files or directories, and return it.

    Malformed records are quarantined in `<target>_unreadable`.
    """
    sources = (
        (boroughs_path, BOROUGH_PROPERTIES),
        (ntas_path, NTA_PROPERTIES),
        (tracts_path, TRACT_PROPERTIES),
    )
    layers = run_concurrently(
        spark, *(partial(read_features, spark, *source) for source in sources)
    )
    quarantine_unreadable(layers, f"{target.rstrip('/')}_unreadable")
    return StoredTable(spark, target, MAP_SHAPES).replace(
        maps.build_shape_table(*(layer.rows for layer in layers))
    )


def export_overlay(
    tracts: DataFrame, overlay: DataFrame, stops: DataFrame, folder: str
) -> None:
    """Overwrite `folder`/tracts with the transit-dependent tracts and `folder`/stops with the scored stops."""
    run_concurrently(
        tracts.sparkSession,
        lambda: write_features(
            maps.build_dependent_tract_layer(tracts),
            f"{folder}/tracts",
            list(TRACT_PROPERTIES),
        ),
        lambda: write_features(
            maps.build_stop_marker_layer(overlay, stops),
            f"{folder}/stops",
            list(MARKER_PROPERTIES),
        ),
    )


def read_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Read both exported layers into one DataFrame with `layer`, `feature_key` and parsed geometry."""
    tracts = read_features(spark, f"{folder}/tracts", TRACT_PROPERTIES).rows
    stops = read_features(spark, f"{folder}/stops", MARKER_PROPERTIES).rows
    tract_layer = tracts.selectExpr(
        "'tracts' AS layer", "tract_id AS feature_key", "geometry"
    )
    stop_layer = stops.selectExpr(
        "'stops' AS layer", "stop_id AS feature_key", "* EXCEPT (stop_id, attributes)"
    )
    return with_geometry(tract_layer.unionByName(stop_layer, allowMissingColumns=True))
