"""Equi-joins for fact tables whose join keys may be heavily skewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairstop.operators.sizing import (
    materialize_if_large,
    fits_broadcast,
    shuffle_partitions,
)
from fairstop.sources.scratch import materialize_with_metrics

ROWS_PER_SALT = 250_000
MAX_SALTED_KEYS = 10_000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    fans_out: bool = False,
    columns: Mapping[str, str] | None = None,
    even: bool = False,
    fold_copies: bool = False,
) -> DataFrame:
    """Join `facts` to the `lookup` table. `how` is inner, left, left_semi or left_anti.

    Rows match if their `keys` are equal and the optional `condition` holds. Set `fans_out` if the lookup table may
    have many rows per key. `columns` selects and aliases lookup columns, so the same table can be joined in
    several roles while its size is measured only once. Set `even` if the facts are known to have no hot keys,
    which skips the skew detection pass. Set `fold_copies` if the facts may contain duplicate rows and it is safe
    to deduplicate them; deduplication is not guaranteed.

    If the lookup table's in-memory size is within the session's broadcast threshold, it is broadcast and the facts
    are not shuffled. Otherwise both sides are shuffled, with the hot keys of the facts salted.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    lookup = materialize_if_large(lookup)
    projected = (
        lookup.selectExpr(*(f"{old} AS {new}" for old, new in columns.items()))
        if columns
        else lookup
    )
    if fits_broadcast(lookup):
        return _join(facts, F.broadcast(projected), keys, how, condition)
    if even:
        return _join(facts, _with_shuffle_hint(projected), keys, how, condition)
    return salted_join(
        facts, projected, keys, how, condition, fans_out, fold_copies=fold_copies
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    condition: Column | None = None,
    fans_out: bool = False,
    rows_per_salt: int = ROWS_PER_SALT,
    fold_copies: bool = False,
) -> DataFrame:
    """Run a shuffle join, salting each hot key in proportion to its row count (pair count with `fans_out`).

    Only the lookup rows of hot keys are replicated. The hot key list is broadcast, so it is capped at the
    `MAX_SALTED_KEYS` largest; any other key has less than 1 / `MAX_SALTED_KEYS` of the work and is not salted. The
    salt is a row hash, so it is deterministic across task retries, but callers must deduplicate rows first. With
    `fold_copies` they are deduplicated here, and the extra shuffle only runs if there is a hot key.
    """
    has_null_key = F.expr(" OR ".join(f"{key} IS NULL" for key in keys))
    if fans_out:
        tagged_keys = facts.selectExpr(*keys, "true AS _fact").union(
            lookup.filter(~has_null_key).selectExpr(*keys, "false")
        )
        key_counts = tagged_keys.groupBy(*keys).agg(
            F.expr(
                "double(count_if(_fact)) * greatest(count_if(NOT _fact), 1) AS _rows"
            )
        )
    else:
        key_counts = facts.groupBy(*keys).agg(F.expr("double(count(*)) AS _rows"))
    skewed_keys = key_counts.filter(F.col("_rows") > rows_per_salt)
    salt_count_sql = f"least(ceil(_rows / {rows_per_salt}), {4 * shuffle_partitions(facts)}) AS _salts"
    top_keys = (
        skewed_keys.orderBy(F.desc("_rows"))
        .limit(MAX_SALTED_KEYS)
        .selectExpr(*keys, salt_count_sql)
    )
    hot_keys, metrics = materialize_with_metrics(top_keys, keys=F.count("*"))
    lookup = _with_shuffle_hint(lookup)
    if not metrics["keys"]:
        return _join(facts, lookup, keys, how, condition)
    if fold_copies:
        facts = facts.distinct()
    hot_keys = F.broadcast(hot_keys)
    row_hash = F.xxhash64(*facts.columns)
    # Null keys never match, so those rows can go to any partition.
    salt = F.when(has_null_key, row_hash).otherwise(
        F.pmod(row_hash, F.expr("coalesce(_salts, 1)"))
    )
    salted = facts.join(hot_keys, keys, "left").withColumn("_salt", salt).drop("_salts")
    replicated = lookup.join(hot_keys, keys, "left").selectExpr(
        "*", "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
    )
    return _join(
        salted, replicated.drop("_salts"), [*keys, "_salt"], how, condition
    ).drop("_salt")


def _with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join; Spark would otherwise broadcast a table whose compressed files are small."""
    return df.hint("merge")


def _join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return facts.join(lookup, keys, how)
    key_aliases = {key: f"_table_{key}" for key in keys}
    keys_match = F.expr(
        " AND ".join(f"{key} = {alias}" for key, alias in key_aliases.items())
    )
    return facts.join(
        lookup.withColumnsRenamed(key_aliases), keys_match & condition, how
    ).drop(*key_aliases.values())
