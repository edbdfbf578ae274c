"""Array expressions that remain efficient on very large arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 128


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` or its lambdas use it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def cumulative_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Appending to an array copies it, so sums are computed within blocks and then across blocks.
    """

    def scan(values: Column, initial: Column) -> Column:
        def append_sum(acc: Column, value: Column) -> Column:
            return F.concat(acc, F.array(F.element_at(acc, -1) + value))

        return F.aggregate(values, F.array(initial).cast("array<bigint>"), append_sum)

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_BLOCK)
        )
        return F.transform(starts, lambda start: F.slice(values, start, _BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        zero = F.lit(0).cast("bigint")
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, zero, lambda acc, x: acc + x)
        )
        offsets = F.slice(scan(totals, zero), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                offsets,
                lambda block, offset: F.slice(scan(block, offset), 2, _BLOCK),
            )
        )

    return let(let(numbers, split_into_blocks), scan_blocks)
