"""Separate valid from unreadable records in downloaded files, and quarantine the unreadable ones."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstop.schemas import UNREADABLE_RECORDS
from fairstop.sources.scratch import materialize_with_metrics
from fairstop.sources.tables import StoredTable

logger = logging.getLogger(__name__)


class ParsedRecords(NamedTuple):
    """Valid `rows`, plus the `file`, `reason` and raw text of each of the `n_unreadable` rejected records."""

    rows: DataFrame
    unreadable: DataFrame
    n_unreadable: int

    @classmethod
    def split(cls, parsed: DataFrame, source: str) -> ParsedRecords:
        """Split `parsed` into valid and unreadable rows by `_problem`, a nullable struct of file, reason and record."""
        materialized, metrics = materialize_with_metrics(
            parsed, problems=F.count("_problem"), example=F.min("_problem")
        )
        if metrics["problems"]:
            logger.warning(
                "%d records of %s are unreadable, such as %.400s",
                metrics["problems"],
                source,
                metrics["example"],
            )
        unreadable = materialized.filter("_problem IS NOT NULL").select("_problem.*")
        return cls(
            materialized.filter("_problem IS NULL").drop("_problem"),
            unreadable,
            metrics["problems"],
        )


def quarantine_unreadable(sources: Sequence[ParsedRecords], path: str) -> None:
    """Overwrite the table at `path` with the unreadable records of `sources`. An empty table is never created."""
    table = StoredTable(sources[0].rows.sparkSession, path, UNREADABLE_RECORDS)
    if table.exists() or any(source.n_unreadable for source in sources):
        table.replace(
            reduce(DataFrame.union, (source.unreadable for source in sources))
        )
