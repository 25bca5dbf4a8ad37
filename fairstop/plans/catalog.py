"""Registry for looking up plans by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from fairstop.plans import (
    access,
    equity,
    geography,
    ingestion,
    monitoring,
    network,
    patterns,
    recommendations,
    service,
    timetable,
)

TOPIC_MODULES = (
    timetable,
    ingestion,
    geography,
    access,
    service,
    equity,
    network,
    patterns,
    monitoring,
    recommendations,
)


def all_plans() -> dict[str, Callable]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: function
        for module in TOPIC_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
