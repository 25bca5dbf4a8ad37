"""Predefined corpus pipelines. Each takes a Spark session and a corpus directory, and returns one DataFrame.

The directory contains Parquet tables named `<table>.parquet`, with the columns listed in `TABLES`.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairstop.llm import quality
from fairstop.llm.decontamination import find_contamination
from fairstop.llm.language import identify_languages, train_language_model
from fairstop.llm.license_notices import KEY_PHRASES, NOTICES
from fairstop.llm.licenses import scan_licenses
from fairstop.llm.mixing import (
    MAX_DOMAINS,
    MAX_SOURCES,
    MixtureConfig,
    fit_sampling_rates,
    compute_temperature_weights,
)
from fairstop.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from fairstop.llm.repeats import remove_repeats
from fairstop.llm.token_store import read_tokens, write_tokens
from fairstop.llm.toxicity import score_toxicity, train_toxicity
from fairstop.llm.urls import is_site_rule, classify_urls
from fairstop.sources.inputs import input_path
from fairstop.sources.scratch import scratch_path

TABLES = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url"),
}
# Hostname keywords that indicate gambling, pornography, drug spam or advertising.
BLOCKED_HOST_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "jackpot",
    "porn",
    "xxx",
    "adult",
    "escort",
    "pills",
    "viagra",
    "cialis",
    "ads",
    "adserver",
    "spam",
)
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
    # Block non-content pages on every site: account, shopping, session and download URLs.
    "*/wp-admin/*": "block",
    "*/wp-login.php*": "block",
    "*/login?*": "block",
    "*/cart/*": "block",
    "*/checkout/*": "block",
    "*?replytocom=*": "block",
    "*;jsessionid=*": "block",
    "*.exe": "block",
    "*.apk": "block",
    "*.torrent": "block",
    **{f"~{word}": "block" for word in BLOCKED_HOST_WORDS},
}
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the `TABLES` from a corpus directory."""
    return spark.read.parquet(input_path(data_dir, name)).select(*TABLES[name])


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes covered by duplicate 200-byte substrings in each document, and a hash of the remaining text."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of a third of the documents for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(1, of=3)
    model = train_toxicity(
        docs.join(labels.hint("shuffle_hash"), "doc_id").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.7).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words covered by benchmark 10-grams in each document, and a hash of the matching item IDs."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates and copy counts to rebalance sources and languages at equal corpus size."""
    docs = read_table(spark, data_dir, "documents")
    labelled, mixture = build_balanced_mixture(
        docs, read_table(spark, data_dir, "labels"), size=1.0, max_rate=4.0
    )
    top_domain_index = F.array_position("posterior", F.array_max("posterior")).cast(
        "int"
    )
    domain = F.element_at(
        F.lit(list(mixture.domains)).cast("array<string>"), top_domain_index
    )
    return fit_sampling_rates(docs, labelled, mixture).select(
        "doc_id",
        "n_tokens",
        domain.alias("domain"),
        F.array_max("posterior").alias("membership"),
        "rate",
        "copies",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents (three-word shingles, 85% similarity) and flag the one to keep in each group."""
    docs = read_table(spark, data_dir, "documents")
    groups = group_near_duplicates(
        docs, SimilarityConfig(shingle_words=3, threshold=0.85)
    )
    return groups.selectExpr("*", "doc_id = component_id AS kept")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the cutoffs calibrated for its language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality.evaluate_quality(docs, labels).select(
        "doc_id", *counts, "base_failed", "kept", "severity", "cutoff"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page with `URL_RULES`.

    The deciding rule is reported in `rule` if it is a site rule, or in `wildcard` if it is a wildcard or keyword rule.
    """
    rules = spark.createDataFrame(
        pa.table({"rule": list(URL_RULES), "verdict": list(URL_RULES.values())})
    )
    rule = F.col("rule")
    return classify_urls(read_table(spark, data_dir, "pages"), rules).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule(rule), rule).alias("rule"),
        "verdict",
        F.when(~is_site_rule(rule), rule).alias("wildcard"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license key phrase positions, detected licenses and highest notice coverage."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), KEY_PHRASES + NOTICES
    )
    phrases = F.filter("findings", lambda finding: finding.template < len(KEY_PHRASES))
    return scanned.withColumn("phrases", phrases).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.start) AS first_word",
        "array_max(phrases.start) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(findings.label)), ',') AS labels",
        "coalesce(array_max(findings.coverage), 0D) AS score",
    )


def token_checksums(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read back each document's offset, length and checksum."""
    return build_token_store(read_table(spark, data_dir, "documents"), out_dir)


def build_token_store(
    docs: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write `docs` to a token store, then read back each document's offset, length and checksum.

    Without `out_dir`, the store is temporary and lasts for the lifetime of the application.
    `tokenizer_dir` contains the `TOKENIZER` file and defaults to the TOKENIZER_DIR environment variable.
    """
    store = out_dir or scratch_path(docs.sparkSession, "tokens")
    write_tokens(
        docs,
        store,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER),
        END_OF_DOCUMENT,
    )
    return read_tokens(docs.sparkSession, store).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def build_balanced_mixture(
    docs: DataFrame, labels: DataFrame, size: float, max_rate: float
) -> tuple[DataFrame, MixtureConfig]:
    """Return the labelled documents, with language as domain, and a mixture weighted by the square root of size."""
    labelled = docs.join(labels.hint("shuffle_hash"), "doc_id", "left_semi").selectExpr(
        "text", "lang AS domain"
    )
    domains = compute_temperature_weights(docs, "lang", MAX_DOMAINS)
    sources = compute_temperature_weights(docs, "source", MAX_SOURCES)
    # A null language is not a separate domain: the classifier assigns a domain to those documents.
    non_null_domains = {
        name: weight for name, weight in domains.items() if name is not None
    }
    return labelled, MixtureConfig(non_null_domains or domains, sources, size, max_rate)


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold
