"""Slot sets encoded as bitmasks: one integer, `bits`, covers the 48 slots of a `half_day`.

Masks are partially aggregated with `bit_or` before the shuffle, so computing a route's collected slots shuffles
two rows per route and day, regardless of the number of positions. Merging is idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairstop.functions.slots import SLOTS_PER_DAY

SLOTS_PER_MASK = SLOTS_PER_DAY // 2


def with_slot_bit(df: DataFrame) -> DataFrame:
    """Add the `half_day` and `bits` columns that encode each row's `slot`."""
    return df.selectExpr(
        "*",
        f"floor(slot / {SLOTS_PER_MASK}) AS half_day",
        f"shiftleft(1L, int(pmod(slot, {SLOTS_PER_MASK}))) AS bits",
    )


def merge_masks(masks: DataFrame, *keys: Column | str) -> DataFrame:
    """Merge masks with bitwise OR, grouped by `keys` and `half_day`."""
    return masks.groupBy(*keys, "half_day").agg(F.bit_or("bits").alias("bits"))


def count_slots_between(start_slot: str, end_slot: str) -> Column:
    """Count a mask's set slots in the half-open range [`start_slot`, `end_slot`). Both bounds are SQL expressions."""

    def count_before_sql(slot: str) -> str:
        width = f"int(greatest(0, least({SLOTS_PER_MASK}, {slot} - half_day * {SLOTS_PER_MASK})))"
        return f"bit_count(bits & (shiftleft(1L, {width}) - 1))"

    return F.expr(f"{count_before_sql(end_slot)} - {count_before_sql(start_slot)}")


def explode_contiguous_spans(masks: DataFrame) -> DataFrame:
    """Explode each mask into one row per span of consecutive slots, from `first_slot` to `last_slot` inclusive."""

    def decode_slots_sql(bits: str) -> str:
        offsets = (
            f"filter(sequence(0, {SLOTS_PER_MASK - 1}), i -> getbit({bits}, i) = 1)"
        )
        return f"transform({offsets}, i -> half_day * {SLOTS_PER_MASK} + i)"

    span_starts = decode_slots_sql("bits & ~(bits << 1)")
    span_ends = decode_slots_sql("bits & ~(bits >> 1)")
    spans = f"zip_with({span_starts}, {span_ends}, (a, b) -> named_struct('first_slot', a, 'last_slot', b))"
    return masks.selectExpr("* EXCEPT (half_day, bits)", f"inline({spans})")
