"""The layers of a study that several jobs and reports share, derived on demand from one data folder."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable
from dataclasses import replace
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from fairstop.analysis import (
    access,
    amenities,
    census,
    equity,
    network,
    positions,
    service,
    timetable,
)
from fairstop.operators.containment import PolygonIndex
from fairstop.operators.sizing import materialize_lookup
from fairstop.schemas import (
    CENSUS_TRACTS,
    PROXIMITY_SCORES,
    ROUTES,
    STOP_ROUTES,
    STOPS,
    TRACT_NTA,
    VEHICLE_POSITIONS,
    TableSpec,
)
from fairstop.session import allow_duplicate_json_keys, run_concurrently
from fairstop.settings import DEFAULTS, Settings
from fairstop.sources.inputs import read_input
from fairstop.sources.scratch import materialize
from fairstop.sources.tables import StoredTable


def _layer(build: Callable) -> property:
    """A property that is computed once per study, even if several threads ask for it at the same time."""

    @wraps(build)
    def once(study: Study):
        with study._locks[build]:
            if build.__name__ not in study._layers:
                study._layers[build.__name__] = build(study)
        return study._layers[build.__name__]

    return property(once)


def _backed_by_table(spec: TableSpec) -> Callable:
    """Lets a layer come from its stored table when the settings name a folder of tables."""

    def decorate(build: Callable) -> Callable:
        @wraps(build)
        def read_or_build(study: Study) -> DataFrame:
            folder = study.settings.tables_dir
            return (
                StoredTable.under(study.spark, folder, spec).read_existing()
                if folder
                else build(study)
            )

        return read_or_build

    return decorate


class Study:
    """Raw inputs and the layers built on them.

    A layer that is read more than once is written to shared scratch space the first time it is asked for.
    Nothing is kept between two `Study` objects. Without a `data_dir`, there is only what the tables in the
    settings' `tables_dir` hold.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None, settings: Settings = DEFAULTS
    ):
        allow_duplicate_json_keys(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self._layers = {}
        self._locks = defaultdict(threading.Lock)

    def from_inputs(self) -> Study:
        """The same study over all days of the raw inputs, for jobs that must not read the tables they build."""
        return Study(
            self.spark,
            self.data_dir,
            replace(self.settings, tables_dir=None, first_day=None, last_day=None),
        )

    def read(self, name: str) -> DataFrame:
        """One raw input."""
        if self.data_dir is None:
            raise ValueError(
                f"The stored tables do not hold {name}; a data folder is needed."
            )
        return read_input(self.spark, self.data_dir, name)

    def layers(self, *names: str) -> list:
        """The named layers, built side by side."""
        return run_concurrently(
            self.spark, *(partial(getattr, self, name) for name in names)
        )

    def reuse(self, layer: str, rows: DataFrame) -> None:
        """Take `rows` that were built from the same inputs and settings as the named `layer`."""
        self._layers[layer] = rows

    @property
    def positions(self) -> DataFrame:
        """The history within the settings' range of days."""
        return positions.filter_by_date_range(
            self.history, self.settings.first_day, self.settings.last_day
        )

    @property
    @_backed_by_table(VEHICLE_POSITIONS)
    def history(self) -> DataFrame:
        return self.read("vehicle_positions")

    @property
    @_backed_by_table(ROUTES)
    def routes(self) -> DataFrame:
        return self.read("stored_routes")

    @property
    def schedule(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The routes, trips and stop times of the pooled feeds."""
        return (
            self.read("gtfs_routes"),
            self.read("gtfs_trips"),
            self.read("gtfs_stop_times"),
        )

    @_layer
    @_backed_by_table(STOP_ROUTES)
    def stop_routes(self) -> DataFrame:
        return materialize(timetable.stop_routes(*self.schedule, self.settings.routes))

    @_layer
    def feed_stops(self) -> DataFrame:
        """One row per stop of the feeds, served or not. Stored tables know only the served ones."""
        if self.data_dir is None:
            return self.stops.drop("borough", "geometry")
        return timetable.deduplicate_stops(self.read("gtfs_stops"))

    @_layer
    def served_stops(self) -> DataFrame:
        return materialize(timetable.served_stops(self.feed_stops, self.stop_routes))

    @_layer
    @_backed_by_table(STOPS)
    def stops(self) -> DataFrame:
        """The stops table: served stops with their point and borough."""
        return materialize(
            timetable.stop_table(*self.layers("served_stops", "study_area_index"))
        )

    @_layer
    def study_area_index(self) -> PolygonIndex:
        return timetable.index_boroughs(
            self.read("borough_shapes"), only=self.settings.study_area
        )

    @_layer
    def borough_index(self) -> PolygonIndex:
        return timetable.index_boroughs(self.read("borough_shapes"))

    @_layer
    def tract_index(self) -> PolygonIndex:
        if self.settings.tables_dir:
            return census.index_tract_table(self.tract_table)
        return census.build_polygon_index(self.read("acs_tracts"), "tract_id")

    @_layer
    def nta_index(self) -> PolygonIndex:
        return census.build_polygon_index(self.read("nta_shapes"), "nta_code")

    @_layer
    def tracts(self) -> DataFrame:
        """Census estimates with their indicators and the transit-dependent flag."""
        indicators = census.compute_tract_indicators(self.read("acs_tracts"))
        return census.with_transit_dependency(
            indicators,
            self.settings.area_median_income,
            self.settings.zero_vehicle_cutoff,
        )

    @_layer
    @_backed_by_table(CENSUS_TRACTS)
    def tract_table(self) -> DataFrame:
        return census.tract_table(self.tracts)

    @_layer
    @_backed_by_table(TRACT_NTA)
    def overlaps(self) -> DataFrame:
        return census.tract_overlaps(self.read("acs_tracts"), self.read("nta_shapes"))

    @_layer
    def stop_tracts(self) -> DataFrame:
        """Every feed stop with its coordinates and tract."""
        return materialize(census.with_tract(self.feed_stops, self.tract_index))

    @_layer
    def dependency(self) -> DataFrame:
        flags = "tract_table" if self.settings.tables_dir else "tracts"
        return equity.get_stop_dependency(*self.layers("stop_tracts", flags))

    @_layer
    def amenities(self) -> DataFrame:
        return amenities.build_amenity_table(self.read("amenity_records"))

    @_layer
    def nearby_amenities(self) -> DataFrame:
        return materialize_lookup(
            access.count_nearby_amenities(
                self.feed_stops, self.amenities, self.settings.walk_meters
            )
        )

    @_layer
    @_backed_by_table(PROXIMITY_SCORES)
    def scores(self) -> DataFrame:
        """The proximity table."""
        nearby, stop_tracts, stop_routes = self.layers(
            "nearby_amenities", "stop_tracts", "stop_routes"
        )
        stops = census.with_food_access(
            timetable.served_stops(stop_tracts, stop_routes), self.read("food_atlas")
        )
        return access.proximity_scores(stops, nearby, self.settings.access_weights)

    @_layer
    def overlay(self) -> DataFrame:
        return equity.overlay(
            *self.layers("scores", "dependency"), self.settings.access_threshold
        )

    @_layer
    def frequencies(self) -> DataFrame:
        """Sightings, frequency and tier of the served stops."""
        return service.stop_frequency(
            self.positions, timetable.served_stops(self.feed_stops, self.stop_routes)
        )

    @_layer
    def route_tiers(self) -> DataFrame:
        return service.route_overview(self.positions, self.routes)

    @_layer
    def redesign_changes(self) -> DataFrame:
        return service.compare_periods(self.positions, self.settings.redesign_at)

    @_layer
    def graph(self) -> DataFrame:
        return materialize(network.stop_graph(self.positions))
