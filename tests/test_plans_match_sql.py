"""Tests that every plan with an exact result returns the same rows as its reference SQL query."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from fairstop.plans import ingestion, recommendations
from fairstop.plans.catalog import all_plans
from fairstop.plans.sql import load_query
from tests.comparing import assert_matches_sql, collect_sorted_rows

SQL_NAME_BY_PLAN = {
    "validate_feeds": "feed_violations",
    "feed_scoped_stop_routes": "feed_scoped_stop_routes",
    "conform_stops": "stop_line_verdicts",
    "merge_routes": "merged_routes",
    "collect_positions": "collected_positions",
    "classify_responses": "response_outcomes",
    "ingest_counts": "ingest_counts",
    "resolve_positions": "resolved_positions",
    "backfill_positions": "backfilled_positions",
    "compact_positions": "compacted_positions",
    "upsert_daily_stop_service": "daily_stop_service",
    "build_census_tracts": "census_tracts",
    "build_tract_nta": "tract_overlaps",
    "nta_rollup": "nta_rollup",
    "stop_boroughs": "stop_boroughs",
    "assign_tracts": "stop_tracts",
    "tract_bus_presence": "tract_bus_presence",
    "route_borough_shares": "route_borough_shares",
    "position_heat_grid": "position_heat_grid",
    "load_amenities": "amenities",
    "amenity_layer_audit": "amenity_layer_audit",
    "stop_amenity_pairs": "stop_amenity_pairs",
    "nearest_amenities": "nearest_amenities",
    "amenity_bus_access": "amenity_bus_access",
    "build_proximity_scores": "proximity_scores",
    "score_sensitivity": "score_sensitivity",
    "service_access": "service_access",
    "route_overview": "route_overview",
    "route_activity": "route_activity",
    "hourly_service_profile": "hourly_service_profile",
    "stop_frequency": "stop_frequency",
    "direction_frequency": "direction_frequency",
    "stop_sighting_gaps": "stop_sighting_gaps",
    "scheduled_vs_observed": "scheduled_vs_observed",
    "vehicle_runs": "vehicle_runs",
    "equity_overlay": "equity_overlay",
    "equity_threshold_sweep": "equity_threshold_sweep",
    "equity_concentration": "equity_concentration",
    "area_concentration": "area_concentration",
    "daily_service_delivery": "daily_service_delivery",
    "neighborhood_scorecard": "neighborhood_scorecard",
    "service_inequality": "service_inequality",
    "redesign_equity_impact": "redesign_equity_impact",
    "export_overlay_map": "overlay_map_features",
    "stop_graph": "stop_graph",
    "network_components": "network_components",
    "low_service_zones": "low_service_zones",
    "rides_to_leave_borough": "rides_to_leave_borough",
    "partition_quality": "partition_quality",
    "run_health_checks": "daily_health_checks",
    "check_row_count": "row_count_checks",
    "check_gaps": "collection_gaps",
    "check_schema": "position_violations",
    "sweep_health": "sweep_health",
    "active_routes": "active_routes",
    "scheduled_headways": "scheduled_headways",
    "bus_bunching": "bus_bunching",
    "frozen_buses": "frozen_buses",
    "tract_walk_coverage": "tract_walk_coverage",
    "recommend_frequency": "frequency_needs",
    "recommend_coverage": "coverage_gaps",
    "evaluate_redesign": "redesign_changes",
    "recommend_access": "access_needs",
    "recommend_interborough": "interborough_gaps",
}


@pytest.fixture(scope="module")
def comparisons(spark, data_dir, request):
    """Return a completed comparison future per selected plan. Plans run concurrently, as small ones leave most cores idle."""

    def compare(name):
        assert_matches_sql(
            all_plans()[name](spark, data_dir),
            load_query(SQL_NAME_BY_PLAN[name]),
            data_dir,
        )

    selected_plans = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in selected_plans}


@pytest.mark.parametrize("name", SQL_NAME_BY_PLAN)
def test_plan_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name", ["resolve_positions", "tract_bus_presence", "neighborhood_scorecard"]
)
def test_plan_matches_reference_sql_with_broadcast_disabled(
    spark, tiny_data_dir, no_broadcast, name
):
    assert_matches_sql(
        all_plans()[name](spark, tiny_data_dir),
        load_query(SQL_NAME_BY_PLAN[name]),
        tiny_data_dir,
    )


def test_rejected_activities_retain_json_payload(spark, data_dir):
    rejected_df = ingestion.rejected_activities(spark, data_dir)
    assert_matches_sql(
        rejected_df.drop("activity"), load_query("rejection_reasons"), data_dir
    )
    for reason, payload in collect_sorted_rows(rejected_df, "reason", "activity"):
        assert (json.loads(payload).get("MonitoredVehicleJourney") is None) == (
            reason == "no_journey"
        )


def test_recommendations_cover_all_categories_and_mention_subject_id(spark, data_dir):
    recommendations_df = recommendations.build_recommendations(spark, data_dir)
    assert_matches_sql(
        recommendations_df.drop("recommendation"),
        load_query("recommendation_scores"),
        data_dir,
    )
    rows = collect_sorted_rows(
        recommendations_df, "category", "subject_id", "recommendation"
    )
    assert {category for category, _, _ in rows} == {1, 2, 3, 4, 5}
    assert all(subject_id in text for _, subject_id, text in rows)
