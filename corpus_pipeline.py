"""From raw documents to a token store: language, near duplicates, benchmark overlap, mixing, tokenizing.

    python corpus_pipeline.py DATA_DIR OUT_DIR

Each stage takes a Spark session, the previous stage's output, and the corpus directory. Every stage except the last
returns a subset of its input rows unchanged, including any extra columns. All stages accept an empty table and
process texts of any length without truncation.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fairstop.llm.decontamination import drop_contaminated
from fairstop.llm.language import filter_by_language, train_language_model
from fairstop.llm.mixing import mix_documents
from fairstop.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from fairstop.llm.plans import build_balanced_mixture, read_table, build_token_store
from fairstop.session import build_session
from fairstop.sources.files import exists
from fairstop.sources.scratch import scratch_path, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language model on the documents' language tags, and drop texts that match none of those languages.

    Documents are classified by their text, since a tag may be null or wrong. Null texts and texts without letters
    are dropped.
    """
    return filter_by_language(docs, train_language_model(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group. Also deduplicate repeated rows and drop rows with a null id."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item. Texts without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, weighting sources and languages by the square root of their size.

    Sampling is without replacement. Texts without words and rows with a null id are dropped; a null source is
    treated as a separate source.
    """
    return mix_documents(
        docs,
        *build_balanced_mixture(
            docs, read_table(spark, sf_dir, "labels"), size=0.5, max_rate=1.0
        ),
    )


def write_token_store(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write each row's token ids to `store`, and return their location, length and checksum as read back."""
    return build_token_store(docs, store)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", even_out_sources),
    ("token_output", write_token_store),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the `STAGES` on the documents in `sf_dir`, and return the last stage's output.

    Each stage's output is written to `<out_dir>/<stage>` and read back for the next; the token store is written to
    `<out_dir>/tokens`. When resuming an interrupted run, completed stages are skipped, and partially written output
    raises an error instead of being overwritten. Without `out_dir`, output goes to a scratch directory that lasts
    for the lifetime of the application.
    """
    out_dir = out_dir or scratch_path(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if stage is write_token_store:
            stage = partial(stage, store=f"{out_dir}/tokens")
        if not exists(spark, f"{out_dir}/{name}/_SUCCESS"):
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "out_dir", help="folder for the result of each stage and the token store"
    )
    args = parser.parse_args()
    result = run(build_session("corpus-pipeline"), args.data_dir, args.out_dir)
    result.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
