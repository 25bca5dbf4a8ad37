"""Load transit feeds, maintain the position history, and report on bus service and equity."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, time

from pyspark.sql import DataFrame, SparkSession

from fairstop.analysis.amenities import SOURCE_LAYERS
from fairstop.analysis.census import build_polygon_index
from fairstop.analysis.timetable import build_route_table
from fairstop.analysis.validation import check_columns
from fairstop.jobs import (
    layers,
    maps,
    monitoring,
    positions,
    refresh,
    reports,
    timetable,
)
from fairstop.operators.ranking import TIERS
from fairstop.plans.catalog import all_plans
from fairstop.schemas import ROUTES, STOPS, VEHICLE_POSITIONS
from fairstop.session import build_session
from fairstop.settings import DEFAULTS, RouteSelection, Settings, utc_instant
from fairstop.sources.geojson import NTA_PROPERTIES, read_features
from fairstop.sources.gtfs import read_feeds
from fairstop.sources.inputs import INPUT_SCHEMAS, stream_input
from fairstop.sources.tables import StoredTable
from fairstop.streaming import monitoring as monitoring_streams
from fairstop.streaming import positions as position_streams
from fairstop.streaming import service as service_streams
from fairstop.streaming.runs import SLOT_TRIGGER_INTERVAL, StreamRun
from fairstop.study import Study

# Stream name -> (start function, streaming input, static table or None).
STREAMS = {
    "positions": (position_streams.start_collection, "vehicle_responses", "routes"),
    "latest-positions": (
        position_streams.start_latest_positions,
        "vehicle_positions",
        None,
    ),
    "route-activity": (service_streams.start_route_activity, "vehicle_positions", None),
    "closed-slots": (service_streams.start_closed_slots, "vehicle_positions", None),
    "stop-frequency": (
        service_streams.start_stop_frequency,
        "vehicle_responses",
        "routes",
    ),
    "neighborhood-service": (
        service_streams.start_neighborhood_service,
        "vehicle_positions",
        "ntas",
    ),
    "gap-alerts": (monitoring_streams.start_gap_alerts, "vehicle_positions", "routes"),
    "rolling-volume": (
        monitoring_streams.start_rolling_volume,
        "vehicle_positions",
        None,
    ),
}

TABLES = {spec.name: spec for spec in refresh.TABLES}

OPTIONS = {
    "feeds": {"nargs": "+", "help": "GTFS feed folders; earlier feeds win"},
    "pattern": {
        "default": DEFAULTS.routes.pattern,
        "help": "regular expression that studied route ids start with",
    },
    "exclude": {
        "nargs": "*",
        "default": DEFAULTS.routes.excluded,
        "help": "route ids to leave out",
    },
    "scope_by_feed": {
        "action": "store_true",
        "help": "match ids only within their own feed",
    },
    "quoted_newlines": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether CSV fields span lines, which takes one task per file; by default the files are scanned for it",
    },
    "study_area": {
        "default": DEFAULTS.study_area,
        "help": "name of the studied borough",
    },
    "boundaries": {"help": "GeoJSON of the boroughs"},
    "ntas": {"help": "GeoJSON of the neighbourhoods"},
    "tracts": {"help": "GeoJSON of the census tracts"},
    **{
        layer: {"help": "GeoJSON of this list of essential services"}
        for layer in SOURCE_LAYERS
    },
    "library": {"help": "CSV of the libraries"},
    "estimates": {"help": "CSV of the tracts' census estimates"},
    "food": {"help": "CSV of the tracts' food access"},
    "stops": {"help": "the stops table"},
    "store": {"help": "folder of the stored tables"},
    "target": {"help": "folder of the table to write"},
    "stop_routes_target": {"help": "folder of the stop-route table to write"},
    "source": {"help": "Parquet to check"},
    "table": {"choices": TABLES, "help": "the declared table to check it against"},
    "responses": {"help": "Parquet of landed responses"},
    "routes": {"help": "the routes table"},
    "landing": {"help": "folder in which Parquet files keep landing"},
    "checkpoint": {"help": "shared folder in which the stream keeps its progress"},
    "once": {
        "action": "store_true",
        "help": f"work through what has landed and stop, not every {SLOT_TRIGGER_INTERVAL}",
    },
    "files_per_batch": {"type": int, "help": "most files to take in one batch"},
    "data_dir": {"help": "folder of the raw inputs"},
    "out_dir": {"help": "folder of the stored tables"},
    "run_id": {"help": "name of this run; repeat it to resume"},
    "result": {
        "help": "write the whole result here as Parquet, rather than show its first rows"
    },
    "settings": {
        "type": Settings.from_toml,
        "default": DEFAULTS,
        "help": "TOML file of study settings",
    },
    "days": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "UTC days, as YYYY-MM-DD; all by default",
    },
    "first_day": {
        "type": date.fromisoformat,
        "help": "first UTC day whose positions count",
    },
    "last_day": {
        "type": date.fromisoformat,
        "help": "last UTC day whose positions count",
    },
    "as_of": {"type": utc_instant, "help": "time of the check"},
    "tier": {"choices": TIERS},
    "route": {"help": "a single route id"},
    "service_type": {"help": "a single type of essential service"},
    "category": {"type": int, "help": "a single category, 1 to 5"},
    "min_weight": {"type": int, "help": "transitions that make an edge regular"},
    "min_minutes": {"type": int, "help": "shortest spell to report"},
    "min_stops": {"type": int, "help": "stops with service that a tract needs"},
    "top": {"type": int, "help": "only this priority and the more pressing ones"},
    "k": {"type": int, "help": "number of groups"},
    "by": {
        "nargs": "+",
        "choices": ("dependency", "tract_id"),
        "help": "what to group the stops by",
    },
    "list_members": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether to list each cluster's stops",
    },
    "min_share": {
        "type": float,
        "help": "share of the expected volume that an hour needs",
    },
    "min_expected": {
        "type": float,
        "help": "expected sightings below which an hour is not judged",
    },
    "leg_meters": {"type": float, "help": "longest straight leg to or from a street"},
    "start": {
        "type": time.fromisoformat,
        "help": "local time at which the rider sets out",
    },
    "service_id": {"help": "the timetable's name of the service day"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments before starting Spark, then run the command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fairstop").setLevel(logging.INFO)
    args.run(build_session(f"fairstop {args.command}"), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fairstop", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    route_options = ["pattern", "exclude", "quoted_newlines"]
    layer_files = [*SOURCE_LAYERS, "estimates", "tracts", "food"]
    stop_files = ["feeds", "boundaries", "stop_routes_target", "target"]
    _add_command(
        commands, "load-routes", _load_routes, ["feeds", "target"], route_options
    )
    _add_command(
        commands, "merge-routes", _merge_routes, ["feeds", "target"], route_options
    )
    _add_command(
        commands,
        "load-stop-routes",
        _load_stop_routes,
        ["feeds", "target"],
        [*route_options, "scope_by_feed"],
    )
    _add_command(
        commands,
        "load-stops",
        _load_stops,
        stop_files,
        ["study_area", *route_options, "scope_by_feed"],
    )
    _add_command(
        commands,
        "load-map-layers",
        _load_map_layers,
        ["boundaries", "ntas", "tracts", "target"],
    )
    _add_command(
        commands,
        "load-layers",
        _load_layers,
        [*layer_files, "stops", "out_dir"],
        ["settings"],
    )
    _add_command(
        commands, "collect", _collect_positions, ["responses", "routes", "out_dir"]
    )
    _add_command(
        commands, "backfill", _backfill_positions, ["responses", "routes", "out_dir"]
    )
    _add_command(commands, "compact", _compact_history, ["out_dir"], ["days"])
    _add_command(
        commands, "check-health", _check_health, ["routes", "out_dir"], ["days"]
    )
    _add_command(commands, "check-table", _check_table, ["source", "table"])
    _add_command(
        commands,
        "refresh",
        _refresh_tables,
        ["data_dir", "out_dir", "run_id"],
        ["settings"],
    )
    _add_command(commands, "check-store", _check_store, ["store", "as_of"])
    _add_command(commands, "cluster", _cluster_stops, ["store"], ["settings"])
    _add_command(
        commands,
        "report",
        _run_report,
        ["store"],
        ["first_day", "last_day", "route", "result", "settings"],
    )

    streams = commands.add_parser("stream", help="Keep a table current as files land.")
    streams = streams.add_subparsers(dest="name", required=True, metavar="STREAM")
    for name, (start_query, _, static_table) in STREAMS.items():
        required = ["landing", "out_dir", "checkpoint", *filter(None, [static_table])]
        _add_command(
            streams,
            name,
            _run_stream,
            required,
            ["once", "files_per_batch"],
            described_by=start_query,
        )

    plans = commands.add_parser(
        "plan", help="Run one ready-made plan on a data folder."
    )
    plans = plans.add_subparsers(dest="name", required=True, metavar="PLAN")
    for name, plan in all_plans().items():
        _add_command(
            plans,
            name,
            _run_plan,
            ["data_dir"],
            ["result", *_get_plan_parameters(plan)],
            described_by=plan,
        )
    return parser


def _add_command(
    subparsers,
    name: str,
    handler: Callable,
    required,
    optional=(),
    described_by: Callable | None = None,
) -> None:
    description = inspect.getdoc(described_by or handler)
    command = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    for option in (*required, *optional):
        command.add_argument(
            f"--{option.replace('_', '-')}",
            required=option in required,
            **OPTIONS[option],
        )
    command.set_defaults(run=handler)


def _load_routes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the routes table with the selected routes from the feeds."""
    timetable.load_routes(
        spark,
        args.feeds,
        args.target,
        _build_route_selection(args),
        args.quoted_newlines,
    )


def _merge_routes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the selected routes into the routes table and retire those no longer in the feeds."""
    routes = read_feeds(
        spark, args.feeds, "routes", quoted_newlines=args.quoted_newlines
    )
    incoming_routes = build_route_table(routes, _build_route_selection(args))
    timetable.merge_routes(incoming_routes, args.target).groupBy(
        "action"
    ).count().show()


def _load_stop_routes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the stop-route table with the stops served by each selected route."""
    timetable.load_stop_routes(
        spark,
        args.feeds,
        args.target,
        _build_route_selection(args),
        args.quoted_newlines,
    )


def _load_stops(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the stop-route table and the stops table."""
    paths = (args.feeds, args.boundaries, args.stop_routes_target, args.target)
    timetable.load_stops(
        spark,
        *paths,
        args.study_area,
        _build_route_selection(args),
        args.quoted_newlines,
    )


def _load_map_layers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the table of borough, neighbourhood and tract shapes."""
    maps.load_map_layers(spark, args.boundaries, args.ntas, args.tracts, args.target)


def _load_layers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the amenity, census tract and proximity tables from downloaded GeoJSON and CSV files."""
    amenity_paths = {layer: getattr(args, layer) for layer in SOURCE_LAYERS}
    sources = layers.LayerFiles(amenity_paths, args.estimates, args.tracts, args.food)
    layers.build_layers(
        StoredTable(spark, args.stops, STOPS).read_existing(),
        sources,
        args.out_dir,
        args.settings,
    )


def _collect_positions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append positions for active routes from landed responses to the history."""
    positions.collect(
        _read_responses(spark, args), _read_routes(spark, args), args.out_dir
    )


def _backfill_positions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the history with missing sightings from landed responses."""
    positions.backfill(
        _read_responses(spark, args), _read_routes(spark, args), args.out_dir
    )


def _compact_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the history, removing duplicate rows caused by retries and reruns."""
    positions.compact(spark, args.out_dir, args.days)


def _check_health(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run health checks on the stored history and append the results to the monitoring log."""
    history = StoredTable.under(spark, args.out_dir, VEHICLE_POSITIONS).read_existing()
    monitoring.log_health_checks(
        history, _read_routes(spark, args), args.out_dir, args.days
    )


def _check_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a Parquet table against a declared table schema and count the violations."""
    check_columns(spark.read.parquet(args.source), TABLES[args.table]).show()


def _refresh_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build all eight stored tables."""
    refresh.refresh_tables(
        Study(spark, args.data_dir, args.settings), args.out_dir, args.run_id
    )
    refresh.count_table_rows(spark, args.out_dir).show()


def _check_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the columns, values and keys of all eight stored tables, and append the results to the monitoring log."""
    monitoring.log_table_checks(spark, args.store, refresh.TABLES, args.as_of).filter(
        "result = 'fail'"
    ).show(50, False)


def _cluster_stops(spark: SparkSession, args: argparse.Namespace) -> None:
    """Detect stop communities from the stored positions, and store the primary ones."""
    reports.cluster_stored_positions(spark, args.store, args.settings)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report on routes, stops, equity and clusters using only the stored tables."""
    _write_or_show(
        reports.build_reports(
            spark, args.store, args.first_day, args.last_day, args.route, args.settings
        ),
        args,
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    start_query, source, static_table = STREAMS[args.name]
    inputs = [stream_input(spark, args.landing, source, args.files_per_batch)]
    if static_table == "routes":
        inputs.append(lambda: _read_routes(spark, args))
    elif static_table == "ntas":
        inputs.append(
            build_polygon_index(
                read_features(spark, args.ntas, NTA_PROPERTIES).rows, "nta_code"
            )
        )
    start_query(
        *inputs,
        args.out_dir,
        StreamRun(args.checkpoint, None if args.once else SLOT_TRIGGER_INTERVAL),
    ).awaitTermination()


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    plan = all_plans()[args.name]
    plan_kwargs = {
        name: getattr(args, name)
        for name in _get_plan_parameters(plan)
        if getattr(args, name) is not None
    }
    _write_or_show(plan(spark, args.data_dir, **plan_kwargs), args)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=False)


def _get_plan_parameters(plan: Callable) -> list[str]:
    return list(inspect.signature(plan).parameters)[2:]


def _build_route_selection(args: argparse.Namespace) -> RouteSelection:
    return RouteSelection(
        args.pattern,
        tuple(args.exclude),
        scope_by_feed=getattr(args, "scope_by_feed", False),
    )


def _read_responses(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS["vehicle_responses"]).parquet(args.responses)


def _read_routes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return StoredTable(spark, args.routes, ROUTES).read_existing()
