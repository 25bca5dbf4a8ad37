"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

# Column names that the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "doc",
    "overlap",
    "score",
    "label",
    "start",
    "data",
    "size",
    "copies",
    "rate",
    "turn",
    "_salt",
    "a.b",
)


def make_documents_df(spark, texts, ids=None, **columns):
    """Create a DataFrame with `doc_id`, `text`, any extra string `columns`, and `CONFLICTING_COLUMNS`."""
    ids = range(len(texts)) if ids is None else ids
    arrays = {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    arrays |= {name: pa.array(values, pa.string()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(arrays)).withColumns(
        {name: F.lit("other") for name in CONFLICTING_COLUMNS}
    )


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def collect_by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len(rows) == len({row[key] for row in rows})
    return {row[key]: row for row in rows}


def uses_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
