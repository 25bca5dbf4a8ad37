"""Clustering and reporting jobs that run on a directory of stored tables, without the raw inputs."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairstop.analysis import communities, service
from fairstop.schemas import CLUSTERING_QUALITY, STOP_CLUSTERS
from fairstop.session import run_concurrently
from fairstop.settings import DEFAULTS, Settings
from fairstop.sources.tables import StoredTable
from fairstop.study import Study


def write_clustering(study: Study, out_dir: str) -> communities.ClusteringResults:
    """Cluster the study's stops with both methods, and overwrite the primary cluster and quality score tables."""
    results = communities.compare_methods(
        *study.layers("graph", "served_stops"), study.settings.coverage_margin
    )
    clusters, quality = (
        StoredTable.under(study.spark, out_dir, spec)
        for spec in (STOP_CLUSTERS, CLUSTERING_QUALITY)
    )
    run_concurrently(
        study.spark,
        partial(clusters.replace, results.primary()),
        partial(quality.replace, results.quality),
    )
    return results


def cluster_stored_positions(
    spark: SparkSession, store: str, settings: Settings = DEFAULTS
) -> None:
    """Run `write_clustering` on the positions in the `store` directory."""
    write_clustering(Study(spark, None, replace(settings, tables_dir=store)), store)


def build_reports(
    spark: SparkSession,
    store: str,
    first_day: date | None = None,
    last_day: date | None = None,
    route: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the five dashboard reports from the tables in `store`, without modifying them.

    The service reports read only positions from the UTC dates `first_day` through `last_day`. `route` filters the
    two route reports; its tier is still computed relative to all routes. Clusters are read as stored.
    """
    study = Study(
        spark,
        None,
        replace(settings, tables_dir=store, first_day=first_day, last_day=last_day),
    )
    activity, (routes, stops, overlay) = run_concurrently(
        spark,
        lambda: service.route_activity(study.positions, route),
        lambda: study.layers("route_tiers", "frequencies", "overlay"),
    )
    routes = routes if route is None else routes.filter(F.col("route_id") == route)
    clusters = StoredTable.under(spark, store, STOP_CLUSTERS).read_existing()
    reports = [
        _rows(
            "route_overview",
            routes,
            "route_id",
            value="vehicle_count",
            label="service_quality_tier",
        ),
        _rows(
            "route_activity",
            activity,
            "route_id",
            value="vehicle_count",
            slot="collected_at",
        ),
        _rows(
            "stop_frequency",
            stops,
            "stop_id",
            value="frequency",
            label="service_quality_tier",
        ),
        _rows(
            "equity_overlay",
            overlay,
            "stop_id",
            value="composite_score",
            label="if(flagged, 'flagged', NULL)",
        ),
        _rows("primary_clustering", clusters, "stop_id", cluster="cluster_id"),
    ]
    return reduce(DataFrame.union, reports)


def _rows(
    report_name: str,
    df: DataFrame,
    subject_col: str,
    slot="NULL",
    value="NULL",
    label="NULL",
    cluster="NULL",
) -> DataFrame:
    return df.selectExpr(
        f"'{report_name}' AS report",
        f"{subject_col} AS subject_id",
        f"timestamp({slot}) AS slot_start",
        f"double({value}) AS value",
        f"string({label}) AS label",
        f"bigint({cluster}) AS cluster_id",
    )
