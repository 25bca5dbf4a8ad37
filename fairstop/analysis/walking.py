"""Street-network walking distances from stops to amenities. Creeks and rail cuts often force long detours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstop.analysis.access import filter_geolocated_stops
from fairstop.analysis.amenities import LAYERS
from fairstop.functions.geometry import is_valid_coordinate, make_point
from fairstop.functions.grid import CELL_COLUMNS, Grid
from fairstop.operators.graph.edges import to_symmetric_arcs
from fairstop.operators.graph.paths import shortest_paths
from fairstop.operators.joins import lookup_join
from fairstop.operators.proximity import PlaceIndex
from fairstop.operators.sizing import materialize_lookup
from fairstop.sources.scratch import materialize

TILE_METERS = 8000.0
NODES_PER_TILE = 20_000
_COORDINATE_COLUMNS = ["latitude", "longitude"]


def build_walkways(
    nodes: DataFrame,
    segments: DataFrame,
    tile_meters: float = TILE_METERS,
    nodes_per_tile: int = NODES_PER_TILE,
) -> DataFrame:
    """Build the walkable arcs for `shortest_paths`, each with the coordinates of its `src` node.

    A walkway is a bidirectional, non-expressway segment of positive length between two nodes with valid coordinates.
    Grid cells with more than `nodes_per_tile` nodes are hash-partitioned into multiple tiles.
    """
    node_cells = Grid(tile_meters).with_cell(nodes.filter(is_valid_coordinate()))
    tiles_per_cell = node_cells.groupBy(CELL_COLUMNS).agg(
        F.ceil(F.count("*") / nodes_per_tile).alias("parts")
    )
    tile_id = F.xxhash64(*CELL_COLUMNS, F.pmod(F.xxhash64("node_id"), "parts"))
    tiled_nodes = materialize_lookup(
        lookup_join(node_cells, tiles_per_cell, CELL_COLUMNS, "inner").select(
            "node_id", *_COORDINATE_COLUMNS, tile_id.alias("tile")
        )
    )
    walkable_segments = segments.filter(
        "meters > 0 AND kind IS DISTINCT FROM 'expressway'"
    )
    arcs = to_symmetric_arcs(
        walkable_segments.selectExpr(
            "from_node AS src", "to_node AS dst", "double(meters) AS length"
        )
    )
    shortest_arcs = arcs.groupBy("src", "dst").agg(F.min("length").alias("length"))
    arcs_with_dst_tile = lookup_join(
        shortest_arcs,
        tiled_nodes,
        "dst",
        "inner",
        columns={"node_id": "dst", "tile": "dst_tile"},
    )
    src_columns = {
        "node_id": "src",
        **{name: name for name in (*_COORDINATE_COLUMNS, "tile")},
    }
    return materialize(
        lookup_join(
            arcs_with_dst_tile, tiled_nodes, "src", "inner", columns=src_columns
        )
    )


def compute_walk_access(
    stops: DataFrame,
    amenities: DataFrame,
    walkways: DataFrame,
    meters: float,
    leg_meters: float,
) -> DataFrame:
    """Per geolocated stop and layer, compute the uncapped shortest walk to an amenity and count those within `meters`.

    A walk is a straight leg from the stop to a node of `walkways`, a path along any number of arcs, and a straight
    leg to the amenity. Neither straight leg may exceed `leg_meters`. Amenities and stops are deduplicated by
    location, so each location is processed once.
    """
    nodes = materialize(
        walkways.selectExpr("src AS node", "tile", *_COORDINATE_COLUMNS).distinct()
    )
    amenities_by_location = amenities.groupBy("layer", "point", "shape")
    sites = amenities_by_location.agg(
        F.min("amenity_id").alias("site"), F.count("*").alias("size")
    )
    # Run one unbounded multi-source search per layer, plus one search per site bounded by `meters`.
    # Each `source` key starts with its layer and the number of amenities it adds to `amenity_count`.
    sources_expr = f"""stack(2, concat(layer, ' 0'), double('Infinity'), concat_ws(' ', layer, size, site), {meters}D)
                   AS (source, longest)"""
    seeds = (
        PlaceIndex.build(sites, leg_meters)
        .pairs(nodes)
        .selectExpr("tile", "node", "meters AS length", sources_expr)
    )
    stops = filter_geolocated_stops(stops).select("stop_id", make_point().alias("spot"))
    stop_index = PlaceIndex.build(
        stops.selectExpr("spot", "spot AS point").distinct(), leg_meters
    )
    first_legs = stop_index.pairs(nodes).select("spot", "node", "meters")
    walks = lookup_join(
        first_legs, shortest_paths(walkways, seeds), "node", "inner", fans_out=True
    )
    access_by_location = (
        walks.groupBy("spot", "source")
        .agg(F.expr("min(meters + length) AS walk"))
        .groupBy("spot", F.expr("split_part(source, ' ', 1) AS layer"))
        .agg(
            F.min("walk").alias("walk_meters"),
            F.expr(
                f"sum(if(walk <= {meters}, bigint(split_part(source, ' ', 2)), 0)) AS amenity_count"
            ),
        )
    )
    stop_layers = stops.withColumn("layer", F.explode(F.lit(list(LAYERS))))
    stop_access = lookup_join(stop_layers, access_by_location, ["spot", "layer"])
    return stop_access.selectExpr(
        "stop_id", "layer", "walk_meters", "coalesce(amenity_count, 0) AS amenity_count"
    )
