"""Higher-order array expressions for processing a text's words or matches within a single row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it at every reference inside a lambda, for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def array_sum(numbers: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Return the cumulative sums of an integer array.

    Appending to an array copies it, so long arrays are summed in blocks and each block is then
    offset by the total of the preceding blocks.
    """

    def scan_blocks(blocks: Column) -> Column:
        zero = F.lit(0).cast("long")
        offsets = _scan(F.transform(blocks, array_sum), zero)

        def scan_block(block: Column, offset: Column) -> Column:
            return F.slice(_scan(block, offset), 2, _BLOCK_SIZE)

        return F.flatten(
            F.zip_with(blocks, F.slice(offsets, 1, F.size(blocks)), scan_block)
        )

    def split_into_blocks(values: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_BLOCK_SIZE))
        return F.transform(
            block_starts, lambda start: F.slice(values, start, _BLOCK_SIZE)
        )

    return let(let(numbers, split_into_blocks), scan_blocks)


def _scan(numbers: Column, initial: Column) -> Column:
    """Return ``initial`` followed by each cumulative sum offset by ``initial``."""

    def append_sum(acc: Column, x: Column) -> Column:
        return F.concat(acc, F.array(F.element_at(acc, -1) + x))

    return F.aggregate(numbers, F.array(initial), append_sum)
