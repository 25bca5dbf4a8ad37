"""Study configuration. The defaults describe the bus network of Queens, New York."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

# GTFS ids of the shuttle routes, which are excluded from the study.
SHUTTLE_ROUTES = ("Q92", "Q93", "Q96", "Q97", "Q107", "Q108", "Q109", "Q121")

# Prefixes that the real-time feed adds to GTFS route ids (by agency) and stop ids.
AGENCY_PREFIXES = {"MTA NYCT": "MTA NYCT_"}
OTHER_AGENCY_PREFIX = "MTABC_"
STOP_PREFIX = "MTA_"

# Weight of each metric in the access score. Social services are provisional and excluded from the score.
ACCESS_WEIGHTS = {
    "subway_count": 3.0,
    "fqhc_count": 3.0,
    "food_access_score": 3.0,
    "school_count": 2.0,
    "library_count": 1.0,
    "park_count": 1.0,
}


@dataclass(frozen=True)
class RouteSelection:
    """Rules for selecting GTFS routes and mapping them to real-time feed ids.

    `pattern` is a regular expression that must match at the start of the GTFS route id. Feeds are combined,
    so a shared id joins rows across feeds unless `scope_by_feed` is set.
    """

    pattern: str = "Q"
    excluded: tuple[str, ...] = SHUTTLE_ROUTES
    agency_prefixes: Mapping[str, str] = field(default_factory=AGENCY_PREFIXES.copy)
    other_prefix: str = OTHER_AGENCY_PREFIX
    scope_by_feed: bool = False


@dataclass(frozen=True)
class Settings:
    """Study area, thresholds and dates shared by the jobs and reports.

    If `zero_vehicle_cutoff` is unset, a tract's share of zero-vehicle households is high if it exceeds the median.
    If `tables_dir` is set, reports read the positions, routes, stops, tracts, scores and clusters stored there
    instead of recomputing them. Reports include only positions from the UTC dates `first_day` through `last_day`,
    inclusive. A new route is proposed for any gap more than `max_extension_meters` from every suitable stop.
    """

    routes: RouteSelection = field(default_factory=RouteSelection)
    study_area: str = "Queens"
    time_zone: str = "America/New_York"
    walk_meters: float = 400.0
    search_meters: float = 2000.0
    access_weights: Mapping[str, float] = field(default_factory=ACCESS_WEIGHTS.copy)
    access_threshold: float = 0.5
    area_median_income: float = 100_000.0
    zero_vehicle_cutoff: float | None = None
    redesign_at: datetime = datetime(2026, 3, 8, 8, tzinfo=UTC)
    amenities_recent_from: date = date(2024, 3, 12)
    coverage_margin: float = 0.05
    max_extension_meters: float = 5000.0
    tables_dir: str | None = None
    first_day: date | None = None
    last_day: date | None = None

    @classmethod
    def from_toml(cls, path: str) -> Settings:
        """Load settings from a local TOML file, using defaults for missing keys; `[routes]` configures route selection."""
        with open(path, "rb") as file:
            overrides = tomllib.load(file)
        if "redesign_at" in overrides:
            overrides["redesign_at"] = utc_instant(str(overrides["redesign_at"]))
        return cls(routes=RouteSelection(**overrides.pop("routes", {})), **overrides)


def utc_instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


DEFAULTS = Settings()
