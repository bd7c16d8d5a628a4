"""Column expressions that scale to very large arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 128


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if a lambda in `func` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the cumulative sum or maximum of non-negative integer `values`, with a leading 0.

    Appending to an array copies it, so long arrays are processed in blocks.
    """

    def scan(elements: Column, initial: Column) -> Column:
        def accumulate(acc, value):
            return F.array_append(acc, combine(F.element_at(acc, -1), value))

        return F.aggregate(elements, F.array(initial), accumulate)

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        return let(
            scan(totals, F.lit(0)),
            lambda prefixes: F.transform(
                blocks,
                lambda block, index: F.slice(
                    scan(block, prefixes[index]), 2, _BLOCK_SIZE
                ),
            ),
        )

    def split_into_blocks(array: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(_BLOCK_SIZE)
        )
        return F.transform(starts, lambda start: F.slice(array, start, _BLOCK_SIZE))

    return F.array_prepend(
        F.flatten(let(let(values, split_into_blocks), scan_blocks)), 0
    )


def running_sum(values: Column) -> Column:
    """Return prefix sums, where element `i` is the sum of the first `i` values."""
    return prefix_scan(values, lambda a, b: a + b)


def running_max(values: Column) -> Column:
    """Return prefix maxima, where element `i` is the maximum of 0 and the first `i` values."""
    return prefix_scan(values, lambda a, b: F.greatest(a, b))
