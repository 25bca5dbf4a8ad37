"""Data quality and referential integrity checks that count violations per rule in stored tables and GTFS feeds."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairstop.analysis.census import PERCENTAGES
from fairstop.functions.values import pass_or_fail, normalize_stop_id
from fairstop.operators.joins import lookup_join
from fairstop.operators.sizing import materialize_lookup
from fairstop.schemas import VEHICLE_POSITIONS, TableSpec

logger = logging.getLogger(__name__)

# Violation predicate for each position rule. NaN sorts above every number in Spark, so it fails every range check.
VALUE_RULES = {
    "vehicle_missing": "vehicle_id IS NULL",
    "coordinate_missing": "latitude IS NULL OR longitude IS NULL",
    "coordinate_range": "abs(latitude) > 90 OR abs(longitude) > 180",
    "bearing_range": "bearing < 0 OR bearing > 360",
    "direction_value": "direction_ref NOT IN ('0', '1')",
}

# Per stored table: the out-of-range predicate, and the parent table of each foreign key.
RANGE_RULES = {
    "stops": VALUE_RULES["coordinate_range"],
    "vehicle_positions": VALUE_RULES["coordinate_range"],
    "census_tracts": " OR ".join(
        f"{name} NOT BETWEEN 0 AND 100" for name in PERCENTAGES
    ),
}
FOREIGN_KEYS = {
    "stop_routes": {"route_id": "routes", "stop_id": "stops"},
    "vehicle_positions": {"route_id": "routes"},
    "proximity_scores": {"stop_id": "stops"},
    "tract_nta": {"tract_id": "census_tracts"},
}

_union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)


def check_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """For each column in `spec`, count values that cannot be cast to its type, plus nulls if it is required."""
    actual_columns = set(df.columns)

    def build_violation_count(name: str, dtype: str) -> str:
        value = name if name in actual_columns else "NULL"
        expects_value = "true" if name in spec.required else f"{value} IS NOT NULL"
        return f"count_if({expects_value} AND try_cast({value} AS {dtype}) IS NULL) AS {name}"

    counts = df.selectExpr(
        *(build_violation_count(name, dtype) for name, dtype in spec.columns.items())
    )
    return _with_result(counts.unpivot([], None, "column_name", "violations"))


def collect_parent_keys(
    specs: Sequence[TableSpec], tables: Mapping[str, DataFrame]
) -> dict[tuple[str, str], DataFrame]:
    """Return the valid ids for the foreign keys of `specs`, by (key, parent table). Each lookup is materialized once."""
    references = {
        reference
        for spec in specs
        for reference in FOREIGN_KEYS.get(spec.name, {}).items()
    }

    def build_key_lookup(key: str, parent: str) -> DataFrame:
        ids = _select_scalar_columns(tables[parent], {key: "string"}).distinct()
        return materialize_lookup(ids.withColumn(f"{key}_known", F.lit(True)))

    return {reference: build_key_lookup(*reference) for reference in sorted(references)}


def check_table(
    spec: TableSpec,
    tables: Mapping[str, DataFrame],
    parents: Mapping[tuple[str, str], DataFrame] | None = None,
) -> DataFrame:
    """Count violations per rule for one of `tables`. Pass `collect_parent_keys` output as `parents` to reuse lookups.

    'columns' counts declared columns that are missing or have the wrong type. 'required', 'range' and 'reference'
    count violating rows, once per rule, after casting values to the declared types.
    """
    actual_types = dict(tables[spec.name].dtypes)
    foreign_keys = FOREIGN_KEYS.get(spec.name, {})
    null_condition = " OR ".join(f"{name} IS NULL" for name in spec.required)
    counts_by_key = (
        _select_scalar_columns(tables[spec.name], spec.columns)
        .groupBy(*foreign_keys)
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"count_if({null_condition or 'false'}) AS required"),
            F.expr(f"count_if({RANGE_RULES.get(spec.name, 'false')}) AS range"),
        )
    )
    parents = parents or collect_parent_keys([spec], tables)
    for key, parent in foreign_keys.items():
        # Grouping by a single key leaves one row per value, so skew detection can be skipped.
        counts_by_key = lookup_join(
            counts_by_key, parents[key, parent], key, even=len(foreign_keys) == 1
        )
    orphan_condition = " OR ".join(
        f"{key} IS NOT NULL AND {key}_known IS NULL" for key in foreign_keys
    )
    totals = counts_by_key.selectExpr(
        f"'{spec.name}' AS table_name",
        f"{sum(actual_types.get(name) != dtype for name, dtype in spec.columns.items())}L AS columns",
        "sum(required) AS required",
        "sum(range) AS range",
        f"sum(if({orphan_condition or 'false'}, rows, 0)) AS reference",
    )
    return _with_result(
        totals.fillna(0).unpivot("table_name", None, "rule_name", "violations")
    )


def check_positions(
    positions: DataFrame, routes: DataFrame, stops: DataFrame
) -> DataFrame:
    """Count the positions that violate each value, foreign key and id uniqueness rule.

    Schema mismatches are logged, and the rules are then applied after casting values
    to the declared types.
    """
    for difference in VEHICLE_POSITIONS.differences(positions):
        logger.warning("%s: %s", VEHICLE_POSITIONS.name, difference)
    positions = VEHICLE_POSITIONS.conform(positions)
    counts_by_key = positions.groupBy(
        "route_id", normalize_stop_id().alias("stop_id")
    ).agg(
        F.count("*").alias("rows_checked"),
        *(
            F.expr(f"count_if({condition}) AS {rule}")
            for rule, condition in VALUE_RULES.items()
        ),
    )
    joined = lookup_join(
        counts_by_key,
        routes.selectExpr("route_id", "true AS route_known").distinct(),
        "route_id",
    )
    joined = lookup_join(
        joined, stops.selectExpr("stop_id", "true AS stop_known").distinct(), "stop_id"
    )
    totals = joined.selectExpr(
        *(f"sum({name}) AS {name}" for name in ("rows_checked", *VALUE_RULES)),
        "sum(if(route_known IS NULL, rows_checked, 0)) AS route_orphan",
        "sum(if(stop_id IS NOT NULL AND stop_known IS NULL, rows_checked, 0)) AS stop_orphan",
    ).fillna(0)
    distinct_id_count = positions.agg(F.count_distinct("position_id")).scalar()
    counts = totals.withColumn("id_repeated", F.col("rows_checked") - distinct_id_count)
    rule_counts = counts.unpivot("rows_checked", None, "rule_name", "violations")
    return _with_result(rule_counts.select("rule_name", "violations", "rows_checked"))


def check_feeds(
    routes: DataFrame, trips: DataFrame, stop_times: DataFrame, stops: DataFrame
) -> DataFrame:
    """Count null ids and referential integrity violations within each feed.

    Each id in a row counts as a definition (primary key) or a use (foreign key). Summing both per id finds
    ids that are used but not defined without a join, so key skew is not a problem.
    """

    def explode_keys(
        df: DataFrame,
        null_rule: str,
        primary_key: str | None,
        foreign_keys: tuple[str, ...] = (),
    ) -> DataFrame:
        keys = [primary_key, *foreign_keys] if primary_key else foreign_keys
        null_condition = " OR ".join(f"{key} IS NULL" for key in keys)
        key_structs = ", ".join(
            f"""struct('{key}' AS kind, {key} AS id, {int(key == primary_key)} AS defined, {int(key != primary_key)} AS used,
                       int({key == keys[0]} AND ({null_condition})) AS {null_rule})"""
            for key in keys
        )
        return df.selectExpr("feed_rank", f"inline(array({key_structs}))")

    null_rules = ("route_id_null", "stop_id_null", "trip_key_null", "call_key_null")
    key_dfs = [
        explode_keys(routes, "route_id_null", "route_id"),
        explode_keys(stops, "stop_id_null", "stop_id"),
        explode_keys(trips, "trip_key_null", "trip_id", ("route_id",)),
        explode_keys(stop_times, "call_key_null", None, ("trip_id", "stop_id")),
    ]
    sum_aggs = (F.sum(name).alias(name) for name in ("defined", "used", *null_rules))
    counts_by_id = (
        reduce(_union_by_name, key_dfs)
        .groupBy("feed_rank", "kind", "id")
        .agg(*sum_aggs)
    )

    def count_unmatched(
        rule: str, key: str, count_column: str, zero_column: str
    ) -> Column:
        return F.expr(
            f"sum(if(kind = '{key}' AND id IS NOT NULL AND {zero_column} = 0, {count_column}, 0)) AS {rule}"
        )

    counts_by_feed = counts_by_id.groupBy("feed_rank").agg(
        *(F.expr(f"coalesce(sum({rule}), 0) AS {rule}") for rule in null_rules),
        count_unmatched("trip_unknown_route", "route_id", "used", "defined"),
        count_unmatched("trip_without_calls", "trip_id", "defined", "used"),
        count_unmatched("call_unknown_trip", "trip_id", "used", "defined"),
        count_unmatched("call_unknown_stop", "stop_id", "used", "defined"),
    )
    return _with_result(
        counts_by_feed.unpivot("feed_rank", None, "rule_name", "violations")
    )


def _select_scalar_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select the non-nested `columns`. Mismatched types are cast to string first to avoid unsupported casts."""
    actual_types = dict(df.dtypes)
    scalar_types = {name: dtype for name, dtype in columns.items() if "<" not in dtype}
    string_casts = {
        name: F.col(name).cast("string")
        for name, dtype in scalar_types.items()
        if actual_types.get(name, dtype) != dtype
    }
    return TableSpec("plain", scalar_types).conform(df.withColumns(string_casts))


def _with_result(rule_counts: DataFrame) -> DataFrame:
    return rule_counts.withColumn("result", pass_or_fail(F.col("violations") == 0))
