"""Run one corpus plan on a directory of tables, and write the full result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from fairstop.llm import plans
from fairstop.session import build_session

PLANS = (
    plans.repeated_text,
    plans.near_duplicate_groups,
    plans.benchmark_overlap,
    plans.document_languages,
    plans.toxicity_scores,
    plans.quality_verdicts,
    plans.url_verdicts,
    plans.license_labels,
    plans.mixing_rates,
    plans.token_checksums,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments before starting Spark, then run the selected plan."""
    parser = argparse.ArgumentParser(prog="fairstop.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for plan in PLANS:
        subparser = subparsers.add_parser(
            plan.__name__, help=inspect.getdoc(plan).replace("%", "%%")
        )
        subparser.add_argument("data_dir", help="folder of the corpus tables")
        subparser.add_argument("result", help="new folder for the result")
        subparser.set_defaults(plan=plan)
    args = parser.parse_args(argv)
    args.plan(
        build_session(f"fairstop {args.plan.__name__}"), args.data_dir
    ).write.parquet(args.result)


if __name__ == "__main__":
    main()
