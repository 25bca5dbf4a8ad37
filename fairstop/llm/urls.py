"""Rule-based URL allowlisting and blocklisting using only DataFrame operations.

There are three types of rule:

- A *site rule* such as `example.org/es/` matches that host and its subdomains, if the path starts with the rule's.
- A *wildcard rule* begins with `*`, such as `*/wp-admin/*`, and must match the full host, path and query. Each
  `*` matches any sequence of characters.
- A *word rule* begins with `~`, such as `~casino`, and matches a host containing that word between dots or hyphens.

Each rule is indexed by its literal token that occurs in the fewest URLs. URLs are joined to this inverted index by
token, and only the candidate rules' regexes are evaluated, so the cost barely grows with the number of rules.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairstop.operators.joins import lookup_join
from fairstop.sources.scratch import materialize

# Every URL gets this token, so it serves as the join key for rules that have no literal token.
_CATCH_ALL_TOKEN = ""


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Classify `pages` (`page_id`, `url`) using `rules` (`rule`, `verdict`).

    Returns `page_id`, `url`, `host`, `path`, the winning `rule` and its `verdict`, or null and `default` if no rule
    matches. Site rules take precedence over other types, then longer rules, then `block` over `allow`.

    The host follows the first `://` and is ASCII-lowercased; paths and queries are compared verbatim, with no length
    limit. A URL that is null or has no `://` has an empty host and path. Rows of `pages` are deduplicated.
    Rules that are null, empty or have no verdict are ignored.
    """
    urls = _parse_urls(pages)
    url_tokens = urls.withColumn(
        "token", F.explode(_extract_tokens(F.col("address"), "[a-z0-9]+"))
    )
    candidates = lookup_join(
        url_tokens, index_rules(rules, url_tokens), "token", fans_out=True
    )
    precedence = F.struct(
        is_site_rule(F.col("rule")), F.length("rule"), "verdict", "rule"
    )
    evaluated_df = candidates.withColumn(
        "fit", F.when(F.regexp_like("address", "regex"), precedence)
    )
    return (
        evaluated_df.filter(
            F.col("fit").isNotNull() | (F.col("token") == _CATCH_ALL_TOKEN)
        )
        .groupBy("page_id", "url", "host", "path")
        .agg(F.max("fit").alias("fit"))
        .select(
            "page_id",
            "url",
            "host",
            "path",
            "fit.rule",
            F.coalesce("fit.verdict", F.lit(default)).alias("verdict"),
        )
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each `rule` and `verdict` with its `regex` and its least frequent `token` in `url_tokens`."""
    rule = F.col("rule")
    valid_rules = rules.select("rule", "verdict").filter(
        "rule NOT IN ('', '~') AND verdict IS NOT NULL"
    )
    # A token next to a wildcard, or at the end of a site rule, may be only a substring of the URL's token.
    rule_pattern = F.when(is_site_rule(rule), F.concat(rule, F.lit("*"))).otherwise(
        rule
    )
    rule_tokens = valid_rules.withColumn(
        "token",
        F.explode(_extract_tokens(rule_pattern, "(?<![a-z0-9*])[a-z0-9]++(?![*])")),
    )
    frequencies = url_tokens.groupBy("token").agg(F.count("*").alias("urls"))
    sort_key = F.struct(F.coalesce("urls", F.lit(0)), -F.length("token"), "token")
    indexed_rules = (
        rule_tokens.join(frequencies, "token", "left")
        .groupBy("rule", "verdict")
        .agg(F.min(sort_key).token.alias("token"))
    )
    return materialize(indexed_rules.withColumn("regex", _rule_to_regex(rule)))


def is_site_rule(rule: Column) -> Column:
    """Return whether `rule` is a site rule rather than a wildcard or word rule."""
    return ~F.substring(rule, 1, 1).isin("*", "~")


def _parse_urls(pages: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    host, path, query = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)([^#]*)", group)
        for group in (1, 2, 3)
    )
    parsed_df = pages.select(
        "page_id", "url", _ascii_lower(host).alias("host"), path.alias("path")
    )
    return parsed_df.withColumn("address", F.concat("host", "path", query))


def _rule_to_regex(rule: Column) -> Column:
    wildcard_regex = F.concat(
        F.array_join(F.transform(F.split(rule, "[*]"), _escape_regex), ".*"),
        F.lit(r"\z"),
    )
    host, path = (F.regexp_extract(rule, "(?s)([^/]*)(.*)", group) for group in (1, 2))
    site_regex = F.concat(
        F.lit("(?:[^/?]*[.])?"),
        _escape_regex(_ascii_lower(host)),
        F.lit("(?![^/?])"),
        _escape_regex(path),
    )
    word = _escape_regex(_ascii_lower(F.substr(rule, F.lit(2))))
    word_regex = F.concat(F.lit("(?:[^/?]*[.-])?"), word, F.lit("(?![^/?:.-])"))
    body = (
        F.when(is_site_rule(rule), site_regex)
        .when(rule.startswith("*"), wildcard_regex)
        .otherwise(word_regex)
    )
    return F.concat(F.lit("(?s)^"), body)


def _extract_tokens(text: Column, pattern: str) -> Column:
    return F.array_union(
        F.regexp_extract_all(_ascii_lower(text), F.lit(pattern), 0),
        F.lit([_CATCH_ALL_TOKEN]),
    )


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
