from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fairstop.llm import plans, sql
from fairstop.llm.__main__ import main
from fairstop.plans.sql import load_query
from tests.comparing import assert_matches_sql

# (plan, reference SQL query name, columns excluded from the comparison because SQL cannot express them)
PLAN_SQL_CASES = [
    (plans.benchmark_overlap, "benchmark_overlap", ()),
    (plans.url_verdicts, "url_verdicts", ()),
    (plans.quality_verdicts, "text_counts", ("kept", "severity", "cutoff")),
    (plans.license_labels, "license_phrases", ("labels", "score")),
]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    """Write a corpus of synthetic texts and URLs built from edge-case fragments and return its directory."""
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    words = [
        "CC",
        "by",
        "cc-BY",
        "All rights reserved",
        "general public",
        "license",
        "İ",
        "é",
        "🙂",
        "$|",
        "a a a",
    ]
    separators = [
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x0c",
        "\x1c",
        "\u00a0",
        "\u2028",
        "\0",
        "_",
        "",
        "\n \n",
    ]
    url_parts = [
        "://",
        "/",
        "?",
        "#",
        ".",
        "example",
        "org",
        "com",
        "/es/",
        "/en/1",
        "/de/",
        "/FR/",
        "\n",
        "É",
        ":80",
        ".exe",
    ]
    url_prefixes = [
        "",
        "x://",
        "x://Example.ORG",
        "x://a.example.org",
        "x://myexample.org",
        "x://com",
        "x://b.com",
        "x://a.net",
        "x://ADS",
        "x://roads.net",
        "x://a-poker.com",
    ]

    def generate_texts(count, max_words):
        generated = (
            "".join(
                rng.choice(words) + rng.choice(separators)
                for _ in range(rng.randint(1, max_words))
            )
            for _ in range(count)
        )
        return [None, "", *generated]

    urls = [
        None,
        *(
            rng.choice(url_prefixes)
            + "".join(rng.choices(url_parts, k=rng.randint(0, 4)))
            for _ in range(1500)
        ),
    ]
    tables = {
        "documents": {
            "doc_id": range(302),
            "text": generate_texts(300, 70),
            "lang": ["en"] * 302,
            "source": ["a"] * 302,
        },
        "benchmark": {"item_id": range(22), "text": generate_texts(20, 9)},
        "labels": {"doc_id": [1], "quality": [1], "toxic": [0]},
        "pages": {"page_id": range(len(urls)), "url": urls},
    }
    tables["documents"]["n_chars"] = [0] * 302
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("folder", ["tiny_data_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("plan", "name", "unstated"),
    PLAN_SQL_CASES,
    ids=[name for _, name, _ in PLAN_SQL_CASES],
)
def test_plan_matches_reference_sql(spark, request, folder, plan, name, unstated):
    folder = request.getfixturevalue(folder)
    assert_matches_sql(
        plan(spark, folder).drop(*unstated), load_query(name, sql.SQL_DIR), folder
    )


def test_cli_writes_all_result_rows(spark, awkward_dir, tmp_path):
    main(["license_labels", awkward_dir, str(tmp_path / "result")])
    assert pq.read_table(tmp_path / "result").num_rows == 302
