"""Timetable-based travel times from all stops at once.

The search runs backwards from the destinations, one ride per round, as in the RAPTOR algorithm (Delling, Pajor and
Werneck, 2012). Each (stop, time) pair has a *prospect* (a label, in RAPTOR terms) per destination layer: the earliest
arrival time and the fewest rides that achieve it, bit-packed into one integer that sorts in the same order. Prospects
are stored only for scheduled stop times (*calls*), so state grows with the timetable rather than with stop pairs.
Each round processes only the frontier of prospects improved by the previous round: the trips that serve them, and
the stops those trips depart from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fairstop.analysis.timetable import join_to_trips
from fairstop.functions.values import parse_gtfs_time
from fairstop.operators.joins import lookup_join
from fairstop.operators.sizing import fits_broadcast, materialize_lookup
from fairstop.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

_RIDE_BITS = 24
_TRIP_KEY = ["feed_rank", "trip_id"]


def parse_stop_times(
    stop_times: DataFrame, trips: DataFrame, stops: DataFrame
) -> DataFrame:
    """Return the distinct stop times of `trips` at `stops`.

    Rows without an integer `sequence` and a parseable `arrival` and `departure` are dropped.
    """
    parsed = stop_times.select(
        *_TRIP_KEY,
        "stop_id",
        F.expr("try_cast(stop_sequence AS bigint) AS sequence"),
        parse_gtfs_time("arrival_time").alias("arrival"),
        parse_gtfs_time("departure_time").alias("departure"),
    ).dropna()
    calls = join_to_trips(
        parsed, trips.select(_TRIP_KEY).distinct(), _TRIP_KEY
    ).distinct()
    return lookup_join(calls, stops.select("stop_id"), "stop_id", "left_semi")


def compute_travel_times(
    calls: DataFrame,
    stops: DataFrame,
    destinations: DataFrame,
    layers: Sequence[str],
    start: int,
) -> DataFrame:
    """Compute, per stop and layer, the `seconds` from `start` to the earliest arrival at a destination.

    `rides` is the fewest rides that achieve that arrival. Both are null if no destination is reachable.
    `destinations` has `stop_id` and `layer` columns, and `calls` is the output of `parse_stop_times`. A ride goes
    from one call to any later call of the same trip whose arrival is not before the boarding time. Transfers are
    allowed only at the same stop; walking is not modeled.
    """
    layer_flags = destinations.groupBy("stop_id").agg(
        *(F.bool_or(F.col("layer") == layer).alias(layer) for layer in layers)
    )
    upcoming_calls = calls.filter(f"greatest(arrival, departure) >= {start}")
    is_out_of_order = F.min("arrival").over(_downstream_stops_window()) < F.col(
        "departure"
    )
    calls, call_metrics = materialize_with_metrics(
        upcoming_calls.withColumn("backwards", is_out_of_order)
        .withColumn(
            "irregular",
            F.coalesce(
                F.bool_or("backwards").over(Window.partitionBy(_TRIP_KEY)), F.lit(False)
            ),
        )
        .withColumn(
            "place",
            F.dense_rank().over(Window.partitionBy(_TRIP_KEY).orderBy("sequence")) - 1,
        ),
        last_place=F.expr("max(if(irregular, place, 0))"),
    )
    stop_events = calls.selectExpr(
        "stop_id", "explode(array(arrival, departure)) AS time"
    )
    stop_events = stop_events.union(stops.select("stop_id", F.lit(start))).distinct()
    initial_cols = (
        F.expr(f"if({layer}, shiftleft(bigint(time), {_RIDE_BITS}), NULL) AS {layer}")
        for layer in layers
    )
    prospects = materialize_lookup(
        lookup_join(stop_events, layer_flags, "stop_id").select(
            "stop_id", "time", *initial_cols
        )
    )
    frontier = prospects.dropna(how="all", subset=list(layers))
    place_bits = (call_metrics["last_place"] or 0).bit_length()
    while True:
        frontier_calls, _ = _split_by_affected_keys(calls, frontier, ["stop_id"])
        trip_calls, _ = _split_by_affected_keys(calls, frontier_calls, _TRIP_KEY)
        boardings = materialize(
            _boardings(trip_calls, frontier, layers, place_bits).dropna(
                how="all", subset=list(layers)
            )
        )
        affected, unaffected = _split_by_affected_keys(
            prospects, boardings, ["stop_id"]
        )
        updated = _propagate_best_arrivals(affected, boardings, layers).unionByName(
            unaffected.withColumn("gained", F.lit(False))
        )
        previous_prospects, (prospects, round_metrics) = (
            prospects,
            materialize_with_metrics(updated, gains=F.count_if("gained")),
        )
        drop_materialized(previous_prospects, boardings)
        frontier = prospects.filter("gained")
        if not round_metrics["gains"]:
            break
    start_prospects = prospects.filter(F.col("time") == start).unpivot(
        "stop_id", list(layers), "layer", "prospect"
    )
    seconds_sql = f"shiftright(prospect, {_RIDE_BITS}) - {start}"
    rides_sql = f"int(prospect % {1 << _RIDE_BITS})"
    return start_prospects.selectExpr(
        "stop_id", "layer", f"{seconds_sql} AS seconds", f"{rides_sql} AS rides"
    )


def _split_by_affected_keys(
    rows: DataFrame, changed: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into those whose `keys` may be in `changed` and those whose keys are not."""
    key_hashes = materialize_lookup(
        changed.select(F.xxhash64(*keys).alias("mark")).distinct()
    )
    if not fits_broadcast(key_hashes):
        return rows, rows.limit(0)
    key_hashes = F.broadcast(key_hashes)
    join_condition = F.xxhash64(*keys) == F.col("mark")
    return rows.join(key_hashes, join_condition, "left_semi"), rows.join(
        key_hashes, join_condition, "left_anti"
    )


def _downstream_stops_window() -> WindowSpec:
    return (
        Window.partitionBy(_TRIP_KEY)
        .orderBy(F.desc("sequence"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )


def _boardings(
    calls: DataFrame, prospects: DataFrame, layers: Sequence[str], place_bits: int
) -> DataFrame:
    """Compute the boarding prospects of each call, by `stop_id` and `time`: the best downstream prospect plus one ride."""
    column_mapping = {
        "stop_id": "stop_id",
        "time": "arrival",
        **{layer: layer for layer in layers},
    }
    alightings = lookup_join(
        calls, prospects, ["stop_id", "arrival"], columns=column_mapping
    )
    best_downstream = (
        (F.min(layer).over(_downstream_stops_window()) + 1).alias(layer)
        for layer in layers
    )
    regular_boardings = alightings.filter("NOT irregular").select(
        "stop_id", F.col("departure").alias("time"), *best_downstream
    )
    if not place_bits:
        return regular_boardings
    # In a trip with out-of-order times, later calls must also be compared by time. Any two `place` indexes have one
    # highest differing bit, so each bit splits the calls into a boarding and an alighting side, avoiding a self-join.
    calls_by_bit = (
        alightings.filter("irregular")
        .withColumn("bit", F.explode(F.lit(list(range(place_bits)))))
        .selectExpr(
            "*",
            "getbit(place, bit) = 1 AS alights",
            "if(alights, arrival, departure) AS time",
        )
    )
    time_window = Window.partitionBy(
        *_TRIP_KEY, "bit", F.expr("shiftright(place, bit + 1)")
    ).orderBy(F.desc("time"))
    best_reachable = {
        layer: F.min(F.when(F.col("alights"), F.col(layer))).over(time_window) + 1
        for layer in layers
    }
    return regular_boardings.union(
        calls_by_bit.withColumns(best_reachable)
        .filter("NOT alights")
        .select(regular_boardings.columns)
    )


def _propagate_best_arrivals(
    prospects: DataFrame, boardings: DataFrame, layers: Sequence[str]
) -> DataFrame:
    """Give each (stop, time) the best prospect at or after that time, and flag improved rows as `gained`.

    A stop has at most one row per second, which bounds its window partition.
    """
    combined = prospects.selectExpr(*boardings.columns, "true AS known").union(
        boardings.selectExpr("*", "false")
    )
    stop_events = combined.groupBy("stop_id", "time").agg(
        *(F.min(layer).alias(layer) for layer in layers),
        F.struct(
            *(F.expr(f"min(if(known, {layer}, NULL)) AS {layer}") for layer in layers)
        ).alias("before"),
    )
    later_events_window = Window.partitionBy("stop_id").orderBy(F.desc("time"))
    propagated = stop_events.withColumns(
        {layer: F.min(layer).over(later_events_window) for layer in layers}
    )
    return propagated.withColumn("gained", F.struct(*layers) != F.col("before")).drop(
        "before"
    )
