"""DataFrame size estimation for broadcast, materialization and repartitioning decisions."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from fairstop.sources.scratch import is_materialized, materialize_with_metrics

_BYTES_PER_COSTLY_TASK = 64 * 1024
_BYTES_PER_SCAN_TASK = 4 * 1024 * 1024
_WORD_BYTES = 8
_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a materialized table, otherwise derived from its inputs."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def memory_bytes(df: DataFrame) -> int:
    """Return the in-memory size of the rows of `df`. The result is cached, so each DataFrame is scanned at most once."""
    if df not in _size_cache:
        # Coalesce a small table to one partition to avoid a shuffle.
        input_df = df.coalesce(1) if estimated_bytes(df) <= _BYTES_PER_SCAN_TASK else df
        _size_cache[df] = input_df.agg(_total_bytes(df)).first()[0]
    return _size_cache[df]


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the `memory_bytes` of `table` are within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = _get_broadcast_threshold(df)
    return estimated_bytes(df) <= threshold and memory_bytes(df) <= threshold


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table and cache its `memory_bytes` in the same pass."""
    materialized, metrics = materialize_with_metrics(df, size=_total_bytes(df))
    _size_cache[materialized] = metrics["size"]
    return materialized


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize `df` if it looks too large to broadcast, since Spark overestimates join and aggregate sizes."""
    return (
        df
        if is_materialized(df) or estimated_bytes(df) <= _get_broadcast_threshold(df)
        else materialize_lookup(df)
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame to increase parallelism ahead of CPU-intensive work.

    A DataFrame that is already large enough to use all cores is returned unchanged.
    """
    size_bytes = estimated_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, size_bytes // _BYTES_PER_COSTLY_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < cores * _BYTES_PER_SCAN_TASK
        else df
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _total_bytes(df: DataFrame) -> Column:
    row_size_sql = " + ".join(
        _value_bytes_sql(_quote_identifier(field.name), field.dataType)
        for field in df.schema
    )
    return F.expr(f"coalesce(sum({_WORD_BYTES}L + {row_size_sql}), 0)")


def _value_bytes_sql(value: str, data_type: DataType, depth: int = 0) -> str:
    """Build SQL for the size of one value: a word in its parent, plus the payload for variable-length types."""
    if isinstance(data_type, StringType | BinaryType):
        payload_sql = f"octet_length({value})"
    elif isinstance(data_type, ArrayType):
        element_sql = _value_bytes_sql(
            f"_item{depth}", data_type.elementType, depth + 1
        )
        payload_sql = f"aggregate({value}, {_WORD_BYTES}L, (_sum{depth}, _item{depth}) -> _sum{depth} + {element_sql})"
    elif isinstance(data_type, StructType):
        payload_sql = " + ".join(
            _value_bytes_sql(
                f"{value}.{_quote_identifier(field.name)}", field.dataType, depth
            )
            for field in data_type
        )
    elif isinstance(data_type, MapType | VariantType):
        payload_sql = f"{_WORD_BYTES}L * octet_length(to_json({value}))"
    else:
        return str(_WORD_BYTES)
    return f"({2 * _WORD_BYTES} + coalesce({payload_sql}, 0))"


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
