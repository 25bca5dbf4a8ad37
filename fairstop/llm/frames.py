"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fairstop.llm.arrays import CHUNK_BYTES, iter_slices

HOT_KEY_DIVISOR = 50_000
HOT_KEY_ROWS = 200
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SAMPLE_STEPS_PER_HALVING = 32


def make_text_udf(
    func: Callable[..., pa.Array], result_ddl: str, max_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on chunks of rows, limited to `max_bytes` of the first argument."""
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = [
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_slices(columns[0], max_bytes)
        ]
        return pa.chunked_array(
            [chunk.cast(arrow_type) for chunk in chunks], arrow_type
        ).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not evaluate it once for a filter and again for its result.
    return F.arrow_udf(apply_in_chunks, result_type).asNondeterministic()


def skew_aware_join(
    facts: DataFrame, summary: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Left-join `facts` to a materialized `summary`, which has one row per `key` and its fact count in `count_col`.

    A key is hot if it has more than `HOT_KEY_ROWS` facts and more than 1 / `HOT_KEY_DIVISOR` of all facts, so there
    are fewer than `HOT_KEY_DIVISOR` hot keys. Their summary rows are broadcast and their facts are salted across all
    partitions. The remaining keys use a regular shuffle join.
    """
    packed_df = summary.select(
        key,
        F.struct(*(name for name in summary.columns if name != key)).alias("_summary"),
    )
    key_count = F.col("_summary")[count_col]
    hot_keys_df = packed_df.where(
        (key_count > HOT_KEY_ROWS)
        & (key_count > summary.agg(F.sum(count_col) / HOT_KEY_DIVISOR).scalar())
    )
    flagged_df = facts.join(
        F.broadcast(hot_keys_df.withColumnRenamed("_summary", "_hot")), key, "left"
    )
    salted_df = flagged_df.withColumn(
        "_salt", F.when(F.col("_hot").isNull(), 0).otherwise(F.hash(*facts.columns))
    )
    # Spark would optimize a literal salt into a filter and partition the facts by the join key alone.
    zero_salt_df = packed_df.withColumn(
        "_salt", F.least(key_count, F.lit(0)).cast("int")
    )
    joined_df = salted_df.join(
        zero_salt_df.hint("shuffle_hash"), [key, "_salt"], "left"
    )
    return joined_df.withColumn("_summary", F.coalesce("_hot", "_summary")).select(
        *facts.columns, "_summary.*"
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a uniform value in [0, 1), so that task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def sample_within_budget(
    df: DataFrame, random_value: Column, cost: Column, budget: int
) -> DataFrame:
    """Return the rows with the lowest `random_value` whose total `cost` is within `budget`, or all rows if they fit."""
    bucket_col = F.floor(
        F.log2(F.greatest(random_value, F.lit(2.0**-53))) * _SAMPLE_STEPS_PER_HALVING
    )
    cumulative_cost = 0
    for bucket, bucket_cost in sorted(
        df.groupBy(bucket_col).agg(F.sum(cost)).collect()
    ):
        cumulative_cost += bucket_cost or 0
        if cumulative_cost > budget:
            return df.where(bucket_col < bucket)
    return df


@contextmanager
def shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when each query ends, instead of at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
