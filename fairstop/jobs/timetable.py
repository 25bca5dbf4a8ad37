"""Load routes, stop-route links and stops from GTFS feed directories. Earlier feeds take precedence.

`quoted_newlines` sets whether CSV fields can be multiline; by default this is auto-detected (see `read_feeds`).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fairstop.analysis import timetable
from fairstop.operators.containment import PolygonIndex
from fairstop.schemas import REJECTED_STOPS, ROUTES, STOP_ROUTES, STOPS
from fairstop.session import run_concurrently
from fairstop.settings import DEFAULTS, RouteSelection
from fairstop.sources.geojson import BOROUGH_PROPERTIES, read_features
from fairstop.sources.gtfs import read_feeds
from fairstop.sources.records import quarantine_unreadable
from fairstop.sources.scratch import materialize
from fairstop.sources.tables import StoredTable


def load_routes(
    spark: SparkSession,
    feeds: Sequence[str],
    target: str,
    selection: RouteSelection = DEFAULTS.routes,
    quoted_newlines: bool | None = None,
) -> DataFrame:
    """Overwrite the routes table at `target` with the selected routes from `feeds`, and return it."""
    routes = timetable.build_route_table(
        read_feeds(spark, feeds, "routes", quoted_newlines=quoted_newlines), selection
    )
    return StoredTable(spark, target, ROUTES).replace(routes)


def merge_routes(updates_df: DataFrame, target: str) -> DataFrame:
    """Upsert `updates_df` into the routes table at `target`, and return each route with its merge action."""
    table = StoredTable(updates_df.sparkSession, target, ROUTES)
    table.recover()
    merged_df = materialize(timetable.merge_route_editions(table.read(), updates_df))
    table.replace(merged_df)
    return merged_df


def load_stop_routes(
    spark: SparkSession,
    feeds: Sequence[str],
    target: str,
    selection: RouteSelection = DEFAULTS.routes,
    quoted_newlines: bool | None = None,
) -> DataFrame:
    """Overwrite the stop-route table with the stops served by each selected route, and return it."""
    read = partial(read_feeds, spark, feeds, quoted_newlines=quoted_newlines)
    readers = (partial(read, name) for name in ("routes", "trips", "stop_times"))
    links = timetable.stop_routes(*run_concurrently(spark, *readers), selection)
    return StoredTable(spark, target, STOP_ROUTES).replace(links)


def load_stops(
    spark: SparkSession,
    feeds: Sequence[str],
    boundary_file: str,
    stop_routes_target: str,
    stops_target: str,
    study_area: str = DEFAULTS.study_area,
    selection: RouteSelection = DEFAULTS.routes,
    quoted_newlines: bool | None = None,
) -> DataFrame:
    """Overwrite the stop-route table, then the served stops table, and return the latter.

    Stops are derived from the persisted links, so the two tables are consistent after any complete run.
    Unreadable boundary records are quarantined in `<stops_target>_unreadable`.
    """

    def index_study_area() -> PolygonIndex:
        boundaries = read_features(spark, boundary_file, BOROUGH_PROPERTIES)
        quarantine_unreadable([boundaries], f"{stops_target.rstrip('/')}_unreadable")
        return timetable.index_boroughs(boundaries.rows, only=study_area)

    links, feed_stops, area_index = run_concurrently(
        spark,
        lambda: load_stop_routes(
            spark, feeds, stop_routes_target, selection, quoted_newlines
        ),
        lambda: read_feeds(spark, feeds, "stops", quoted_newlines=quoted_newlines),
        index_study_area,
    )
    served_df = timetable.served_stops(timetable.deduplicate_stops(feed_stops), links)
    return StoredTable(spark, stops_target, STOPS).replace(
        timetable.stop_table(served_df, area_index)
    )


def conform_stops(feed_stops: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Write deduplicated stops in the stops schema, quarantine rows without an ID, and return each row's verdict."""
    spark = feed_stops.sparkSession
    validated_df = materialize(timetable.stop_line_verdicts(feed_stops))
    deduplicated_df = timetable.to_stops_schema(
        validated_df.filter("verdict NOT IN ('no_id', 'superseded')")
    )
    run_concurrently(
        spark,
        lambda: StoredTable(spark, target, STOPS).replace(deduplicated_df),
        lambda: StoredTable(spark, quarantine, REJECTED_STOPS).replace(
            validated_df.filter("verdict = 'no_id'")
        ),
    )
    return validated_df.select(
        "feed_rank",
        "line_no",
        "stop_id",
        "stop_name",
        "latitude",
        "longitude",
        "verdict",
    )
