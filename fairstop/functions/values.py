"""Strict parsing of numbers, JSON and ids from feed text. Malformed input returns null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairstop.settings import STOP_PREFIX

_DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_finite_number(text: Column) -> Column:
    """Parse `text` as a finite double. A plain cast would also accept 'NaN', 'Infinity' and '1d'."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_gtfs_time(time_col: str) -> Column:
    """Parse an HH:MM:SS column into seconds. Hours may exceed 24."""
    seconds = " + ".join(
        f"{60 ** (3 - n)} * try_cast(split_part({time_col}, ':', {n}) AS int)"
        for n in (1, 2, 3)
    )
    return F.when(
        F.col(time_col).rlike(r"^ *\d{1,3}:[0-5]\d:[0-5]\d *$"), F.expr(seconds)
    )


def normalize_stop_id(
    stop_ref_col: str = "next_stop_ref", prefix: str = STOP_PREFIX
) -> Column:
    """Convert the real-time id of a bus's next stop to its timetable id by stripping one leading `prefix`."""
    stop_ref = F.col(stop_ref_col)
    return F.when(
        stop_ref.startswith(prefix), F.substr(stop_ref, F.lit(len(prefix) + 1))
    ).otherwise(stop_ref)


def pass_or_fail(passed: Column) -> Column:
    """Map a boolean check result to the 'pass' or 'fail' label used in the monitoring log."""
    return F.when(passed, "pass").otherwise("fail")


def evaluate_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add `expr` as a column via a single-row generator, so filter pushdown does not re-evaluate it."""
    return df.withColumn(col_name, F.explode(F.array(expr)))


def with_parsed_json(df: DataFrame, col_name: str, text: Column) -> DataFrame:
    """Parse `text` into a variant column, which is null unless `text` is exactly one valid JSON value.

    Spark's parser stops after the first value and ignores the rest, so the text is wrapped in an
    envelope to detect trailing content. Duplicate key handling depends on the session config;
    see `session.allow_duplicate_json_keys`.
    """
    envelope = F.try_parse_json(
        F.concat(F.lit('{"values":['), text, F.lit('],"closed":true}'))
    )
    parsed_value = F.expr("""CASE WHEN try_variant_get(_envelope, '$.closed', 'boolean')
                 AND try_variant_get(_envelope, '$.values[1]') IS NULL
                THEN try_variant_get(_envelope, '$.values[0]') END""")
    return (
        evaluate_once(df, "_envelope", envelope)
        .withColumn(col_name, parsed_value)
        .drop("_envelope")
    )
