"""Ranked recommendations in five categories.

Priority 1 is the highest, and ties share a priority. If `top` is set, only findings with priorities 1 through
`top` are returned.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fairstop.analysis import corridors, recommendations
from fairstop.analysis.recommendations import CATEGORIES
from fairstop.operators.ranking import with_priority
from fairstop.plans.outputs import publish
from fairstop.schemas import RECOMMENDATIONS
from fairstop.session import run_concurrently
from fairstop.settings import DEFAULTS, Settings
from fairstop.study import Study


def recommend_frequency(
    spark: SparkSession,
    data_dir: str,
    top: int | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Category 1: rank low-service routes by the number of transit-dependent stops they serve."""
    return with_priority(
        _frequency_needs(Study(spark, data_dir, settings)), "dependent_stops", top
    )


def recommend_coverage(
    spark: SparkSession,
    data_dir: str,
    top: int | None = None,
    min_stops: int = 1,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Category 2: rank transit-dependent tracts with no observed service at any stop by zero-vehicle households."""
    return with_priority(
        _coverage_gaps(Study(spark, data_dir, settings), min_stops),
        "zero_vehicle_households",
        top,
    )


def evaluate_redesign(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Category 3: compare each stop's frequency before and after the network redesign."""
    return Study(spark, data_dir, settings).redesign_changes


def recommend_access(
    spark: SparkSession,
    data_dir: str,
    top: int | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Category 4: rank flagged stops by access shortfall and list the services they lack."""
    return with_priority(
        _access_needs(Study(spark, data_dir, settings)), "shortfall", top
    )


def recommend_interborough(
    spark: SparkSession,
    data_dir: str,
    top: int | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Category 5: rank tracts with a high inter-borough commute share but no route out of the borough by that share."""
    return with_priority(
        _interborough_gaps(Study(spark, data_dir, settings)),
        "interborough_commute_pct",
        top,
    )


def build_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    category: int | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish recommendation text for all five categories, and return the rows, filtered by `category` if given."""
    if category not in (None, *CATEGORIES):
        raise ValueError(
            f"The category must be one of {tuple(CATEGORIES)}, not {category!r}."
        )
    study = Study(spark, data_dir, settings)
    finders = (
        _frequency_needs,
        _coverage_gaps,
        _redesign_losses,
        _access_needs,
        _interborough_gaps,
    )
    findings = dict(
        zip(
            CATEGORIES,
            run_concurrently(spark, *(partial(finder, study) for finder in finders)),
        )
    )
    table = publish(
        recommendations.build_recommendations_table(findings), RECOMMENDATIONS, out_dir
    )
    return table if category is None else table.filter(table["category"] == category)


def propose_corridors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Propose route extensions and redesigned corridors to close the coverage and inter-borough gaps."""
    study = Study(spark, data_dir, settings)
    coverage, interborough = run_concurrently(
        spark, partial(_coverage_gaps, study), partial(_interborough_gaps, study)
    )
    gap_sites = corridors.find_gap_sites(
        coverage, interborough, study.read("acs_tracts")
    )
    branch_points = corridors.find_branch_points(
        study.positions, study.stop_routes, study.stops
    )
    return corridors.propose(gap_sites, branch_points, settings.max_extension_meters)


def _frequency_needs(study: Study) -> DataFrame:
    return recommendations.frequency_needs(
        *study.layers("route_tiers", "stop_routes", "dependency")
    )


def _coverage_gaps(study: Study, min_stops: int = 1) -> DataFrame:
    return recommendations.coverage_gaps(
        *study.layers("tracts", "stop_tracts", "frequencies"), min_stops
    )


def _redesign_losses(study: Study) -> DataFrame:
    return recommendations.find_redesign_losses(study.redesign_changes)


def _access_needs(study: Study) -> DataFrame:
    return recommendations.access_needs(
        study.overlay, study.scores, study.settings.access_threshold
    )


def _interborough_gaps(study: Study) -> DataFrame:
    return recommendations.interborough_gaps(
        *study.layers("tracts", "stop_tracts", "stop_routes", "stops")
    )
