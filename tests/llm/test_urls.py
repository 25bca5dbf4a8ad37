from __future__ import annotations

from pyspark.sql import functions as F

from fairstop.llm.urls import index_rules, classify_urls
from tests.llm.building import collect_by_id, make_documents_df, uses_python_udf

RULES = [
    ("org/", "allow"),
    ("Example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("tie.net", "allow"),
    ("tie.net", "block"),
    ("*/ads/*.gif", "block"),
    ("*casino*", "block"),
    ("*?a+b=(1)", "block"),
    ("~Bets", "block"),
    ("~", "block"),
    (None, "block"),
    ("", "block"),
    ("net", None),
]
CASES = {
    "https://WWW.Example.ORG/es/a?b#c": ("Example.org/es/", "block"),
    "https://example.org/en/123": ("example.org/en/1", "block"),
    "https://example.org/ES/": ("org/", "allow"),
    "https://myexample.org/es/": ("org/", "allow"),
    "https://example.org": (None, "allow"),
    "https://example.org.net/es/": (None, "allow"),
    "https://a.net/example.org/es/": (None, "allow"),
    "https://tie.net?x": ("tie.net", "block"),
    "https://tie.network/": (None, "allow"),
    "https://a.net/" + "x/" * 100_000 + "ads/b.gif#top": ("*/ads/*.gif", "block"),
    "https://a.net/ads/b.gifs": (None, "allow"),
    "https://bestcasinos.net/": ("*casino*", "block"),
    "https://casino.org/": ("org/", "allow"),
    "https://a.net/?a+b=(1)": ("*?a+b=(1)", "block"),
    "https://top-BETS.a.net/x": ("~Bets", "block"),
    "https://bets:80": ("~Bets", "block"),
    "https://bets.org/": ("org/", "allow"),
    "https://alphabets.net/a.bets.b": (None, "allow"),
    "https://betsy.net?a-bets": (None, "allow"),
    "example.org/es/casino": (None, "allow"),
    "": (None, "allow"),
    None: (None, "allow"),
}


def make_pages_df(spark, urls, ids=None):
    pages_df = make_documents_df(spark, urls, ids).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )
    return pages_df.withColumns(
        {name: F.lit(1) for name in ("host", "token", "rule", "verdict")}
    )


def make_rules_df(spark, rows=RULES):
    return spark.createDataFrame(rows, "rule string, verdict string")


def assert_expected_verdicts(spark):
    classified_df = classify_urls(
        make_pages_df(spark, list(CASES)), make_rules_df(spark)
    )
    assert {
        row.url: (row.rule, row.verdict)
        for row in collect_by_id(classified_df, "page_id").values()
    } == CASES
    assert not uses_python_udf(classified_df)


def test_returns_expected_verdicts(spark):
    assert_expected_verdicts(spark)


def test_returns_expected_verdicts_without_broadcast_join(spark, no_broadcast):
    assert_expected_verdicts(spark)


def test_rules_are_indexed_by_rarest_complete_token(spark):
    tokens_df = spark.createDataFrame(
        ["", "org", "example"] * 3 + ["", "org", "es", "ads"] + ["en"] * 4, "string"
    )
    token_by_rule = {
        row.rule: row.token
        for row in index_rules(make_rules_df(spark), tokens_df.toDF("token")).collect()
    }
    assert [token_by_rule[rule] for rule, _ in RULES[:3] + RULES[5:7]] == [
        "org",
        "es",
        "example",
        "gif",
        "",
    ]
    assert token_by_rule["~Bets"] == "bets"


def test_duplicate_rows_null_ids_and_empty_tables(spark):
    classified_df = classify_urls(
        make_pages_df(spark, ["x://a.org/"] * 3, [1, 1, None]),
        make_rules_df(spark, []),
        default="block",
    )
    assert {
        row.page_id: row.verdict
        for row in collect_by_id(classified_df, "page_id").values()
    } == {1: "block", None: "block"}
    assert classify_urls(make_pages_df(spark, []), make_rules_df(spark)).collect() == []
