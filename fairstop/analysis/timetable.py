"""Build routes, stops and stop-route links from combined GTFS feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairstop.functions.geometry import is_valid_coordinate, make_point, with_geometry
from fairstop.functions.values import parse_finite_number, parse_gtfs_time
from fairstop.operators.containment import PolygonIndex
from fairstop.operators.joins import lookup_join
from fairstop.operators.sizing import repartition_if_small
from fairstop.schemas import STOPS
from fairstop.settings import RouteSelection


def select_routes(feed_routes: DataFrame, selection: RouteSelection) -> DataFrame:
    """Filter routes to `selection` and add the agency prefix to `route_id`. `timetable_id` keeps the original id."""
    prefix = F.lit(selection.other_prefix)
    for agency, agency_prefix in selection.agency_prefixes.items():
        prefix = F.when(F.col("agency_id") == agency, agency_prefix).otherwise(prefix)
    route_id = F.col("route_id")
    is_selected = route_id.rlike(f"^(?:{selection.pattern})") & ~route_id.isin(
        *selection.excluded
    )
    return feed_routes.filter(is_selected).withColumns(
        {"timetable_id": route_id, "route_id": F.concat(prefix, route_id)}
    )


def build_route_table(feed_routes: DataFrame, selection: RouteSelection) -> DataFrame:
    """Build the routes table for a timetable edition. Duplicates are kept and all routes are marked active."""
    return select_routes(feed_routes, selection).selectExpr(
        "route_id", "nullif(route_long_name, '') AS route_name", "true AS active"
    )


def merge_route_editions(existing_routes: DataFrame, edition: DataFrame) -> DataFrame:
    """Upsert `edition` into `existing_routes`, returning one row per route with the `action` taken.

    Routes missing from the edition are kept but marked inactive.
    """
    combined = existing_routes.selectExpr(
        "route_id", "route_name", "active", "false AS new"
    ).union(edition.selectExpr("route_id", "route_name", "active", "true"))
    route_states = combined.groupBy("route_id").agg(
        F.expr("bool_or(new) AS listed"),
        F.expr("bool_or(NOT new) AS known"),
        F.expr("bool_or(NOT new AND active <=> true) AS was_active"),
        F.expr("min(route_name) FILTER (WHERE new) AS new_name"),
        F.expr("min(route_name) FILTER (WHERE NOT new) AS old_name"),
    )
    action_expr = """CASE WHEN NOT known THEN 'inserted'
                     WHEN NOT listed AND was_active THEN 'retired'
                     WHEN listed AND NOT (was_active AND new_name <=> old_name) THEN 'updated'
                     ELSE 'unchanged' END"""
    return route_states.selectExpr(
        "route_id",
        "if(listed, new_name, old_name) AS route_name",
        "listed AS active",
        f"{action_expr} AS action",
    )


def select_trips(
    feed_routes: DataFrame, trips: DataFrame, selection: RouteSelection
) -> DataFrame:
    """Return the trips of the selected routes, joined within each feed, with the prefixed `route_id`."""
    routes = (
        select_routes(feed_routes, selection)
        .select("feed_rank", "timetable_id", "route_id")
        .distinct()
    )
    distinct_trips = trips.withColumnRenamed("route_id", "timetable_id").distinct()
    return lookup_join(
        distinct_trips, routes, ["feed_rank", "timetable_id"], "inner"
    ).drop("timetable_id")


def join_to_trips(
    stop_times: DataFrame, trips: DataFrame, keys: list[str]
) -> DataFrame:
    """Join stop times to `trips`. Use only where duplicate stop times count once, as they may be deduplicated.

    Stop times are by far the largest table in a feed. They are not shuffled if the trips can be broadcast.
    Otherwise they are shuffled once, unless a skewed trip key requires salting.
    """
    return lookup_join(
        stop_times, trips, keys, "inner", fans_out=True, fold_copies=True
    )


def get_scheduled_stop_times(
    feed_routes: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    selection: RouteSelection,
) -> DataFrame:
    """Return (`route_id`, `trip_id`, `stop_id`) rows for the selected routes. The result may contain duplicates."""
    feed_keys = ["feed_rank"] if selection.scope_by_feed else []
    routes = (
        select_routes(feed_routes, selection)
        .select("timetable_id", "route_id", *feed_keys)
        .distinct()
    )
    distinct_trips = trips.selectExpr(
        "trip_id", "route_id AS timetable_id", *feed_keys
    ).distinct()
    selected_trips = lookup_join(
        distinct_trips, routes, ["timetable_id", *feed_keys], "inner"
    ).drop("timetable_id")
    return join_to_trips(
        _drop_incomplete_stop_times(stop_times).select(
            "trip_id", "stop_id", *feed_keys
        ),
        selected_trips,
        ["trip_id", *feed_keys],
    )


def scheduled_headways(
    feed_routes: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    selection: RouteSelection,
) -> DataFrame:
    """Compute scheduled departures, service span and headways per route, direction, stop and service day.

    Times are only meaningful within a feed, so ids are joined per feed. Hours may exceed 24. Departures are
    deduplicated first, so a window partition holds at most one row per second of the day.
    """
    departure_second = parse_gtfs_time("departure_time").alias("second")
    departures = (
        _drop_incomplete_stop_times(stop_times)
        .select("feed_rank", "trip_id", "stop_id", departure_second)
        .filter("second IS NOT NULL")
    )
    group_keys = ["route_id", "direction_id", "stop_id", "service_id"]
    headway_minutes = (
        F.col("second")
        - F.lag("second").over(Window.partitionBy(group_keys).orderBy("second"))
    ) / 60
    return (
        join_to_trips(
            departures,
            select_trips(feed_routes, trips, selection),
            ["feed_rank", "trip_id"],
        )
        .select(*group_keys, "second")
        .distinct()
        .withColumn("wait", headway_minutes)
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("departures"),
            F.expr("(max(second) - min(second)) / 3600 AS span_hours"),
            F.avg("wait").alias("mean_headway_minutes"),
            F.max("wait").alias("max_headway_minutes"),
        )
    )


def stop_routes(
    feed_routes: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    selection: RouteSelection,
) -> DataFrame:
    """Return the distinct (`stop_id`, `route_id`) pairs for the selected routes."""
    return (
        get_scheduled_stop_times(feed_routes, trips, stop_times, selection)
        .select("stop_id", "route_id")
        .distinct()
    )


def build_stop_routes_by_feed(
    feed_routes: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    selection: RouteSelection,
) -> DataFrame:
    """Build `stop_routes` with a `within_feed` flag, false for links caused only by id collisions across feeds."""
    routes = select_routes(feed_routes, selection).selectExpr(
        "timetable_id", "route_id", "feed_rank AS route_feed"
    )
    distinct_trips = trips.selectExpr(
        "trip_id", "route_id AS timetable_id", "feed_rank AS trip_feed"
    ).distinct()
    selected_trips = lookup_join(
        distinct_trips, routes.distinct(), "timetable_id", "inner"
    ).drop("timetable_id")
    return (
        join_to_trips(
            _drop_incomplete_stop_times(stop_times).select(
                "trip_id", "stop_id", "feed_rank"
            ),
            selected_trips,
            ["trip_id"],
        )
        .groupBy("stop_id", "route_id")
        .agg(
            F.expr(
                "bool_or(route_feed = trip_feed AND trip_feed = feed_rank) AS within_feed"
            )
        )
    )


def deduplicate_stops(feed_stops: DataFrame) -> DataFrame:
    """Keep each stop's first record from the earliest feed and parse its coordinates as numbers."""
    first_record = F.expr(
        "min_by(struct(stop_name, stop_lat, stop_lon), struct(feed_rank, line_no)) AS line"
    )
    unique_stops = (
        feed_stops.filter("stop_id IS NOT NULL")
        .groupBy("stop_id")
        .agg(first_record)
        .select("stop_id", "line.*")
    )
    return _with_coordinates(unique_stops).drop("stop_lat", "stop_lon")


def served_stops(stops: DataFrame, links: DataFrame) -> DataFrame:
    """Filter `stops` to those in the stop-route `links`. With one row per stop, the join key is not skewed."""
    return lookup_join(
        stops, links.select("stop_id").distinct(), "stop_id", "left_semi", even=True
    )


def index_boroughs(boroughs: DataFrame, only: str | None = None) -> PolygonIndex:
    """Build a polygon index of all boundary features, or of those whose name exactly matches `only`.

    Features without an id are identified by a hash of their geometry.
    """
    selected_boroughs = (
        boroughs if only is None else boroughs.filter(F.col("boroname") == only)
    )
    feature_expr = "struct(coalesce(feature_id, xxhash64(geometry)) AS feature_id, boroname AS borough) AS feature"
    return PolygonIndex.build(
        with_geometry(
            repartition_if_small(
                selected_boroughs.selectExpr(feature_expr, "geometry").distinct()
            )
        ),
        "feature",
    )


def with_borough(points: DataFrame, borough_index: PolygonIndex) -> DataFrame:
    """Add the `feature_id` and `borough` of the polygon that strictly contains each distinct point, or null if none."""
    return borough_index.locate(points, include_outline=False).select(
        *points.columns, "feature.*"
    )


def stop_table(stops: DataFrame, borough_index: PolygonIndex) -> DataFrame:
    """Build the stops table. Stops outside the indexed boroughs are kept with a null `borough`."""
    return to_stops_schema(with_borough(stops, borough_index))


def to_stops_schema(stops: DataFrame) -> DataFrame:
    """Add a point geometry to each stop and conform the result to the stops table schema."""
    return STOPS.conform(
        stops.withColumns(
            {"geometry": make_point(), "stop_name": F.expr("nullif(stop_name, '')")}
        )
    )


def stop_line_verdicts(feed_stops: DataFrame) -> DataFrame:
    """Validate every feed stop record, adding a `verdict` of 'ok' or the reason the record is unusable."""
    first_records = feed_stops.groupBy("stop_id").agg(
        F.expr("min(struct(feed_rank, line_no)) AS first")
    )
    records = _with_coordinates(
        lookup_join(feed_stops, first_records, "stop_id")
    ).withColumn("located", is_valid_coordinate())
    verdict_expr = """CASE WHEN stop_id IS NULL THEN 'no_id'
                      WHEN struct(feed_rank, line_no) > first THEN 'superseded'
                      WHEN stop_lat IS NULL OR stop_lon IS NULL THEN 'missing_coordinate'
                      WHEN latitude IS NULL OR longitude IS NULL THEN 'bad_number'
                      WHEN NOT located THEN 'out_of_range'
                      ELSE 'ok' END"""
    return records.withColumn("verdict", F.expr(verdict_expr)).drop("first", "located")


def get_exit_stops(stops: DataFrame) -> DataFrame:
    """Return the ids of stops outside the study area. Stops with no geometry cannot be placed and are excluded."""
    return stops.filter("geometry IS NOT NULL AND borough IS NULL").select("stop_id")


def _drop_incomplete_stop_times(stop_times: DataFrame) -> DataFrame:
    return stop_times.filter("trip_id != '' AND stop_id != ''")


def _with_coordinates(df: DataFrame) -> DataFrame:
    coordinates = {
        "latitude": parse_finite_number(F.col("stop_lat")),
        "longitude": parse_finite_number(F.col("stop_lon")),
    }
    return df.withColumns(coordinates)
