"""Helpers for building SQL expressions over array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def total(numbers: Column) -> Column:
    """Sum an integer array."""
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def exclusive_prefix_sums(numbers: Column) -> Column:
    """Return the sum of all preceding elements for each element of an integer array.

    Arrays are immutable, so appending n running sums one at a time would copy n^2/2 values. Instead, this
    computes prefix sums within blocks of size sqrt(n), offset by the prefix sums of the block totals.
    """

    def scan(values: Column, initial: Column) -> Column:
        sums = F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        )
        return F.slice(sums, 1, F.size(values))

    def split_into_blocks(values: Column) -> Column:
        width = F.sqrt(F.size(values)).cast("int") + 1
        return F.transform(
            F.sequence(F.lit(1), F.size(values) + 1, width),
            lambda start: F.slice(values, start, width),
        )

    def scan_blocks(blocks: Column) -> Column:
        return F.flatten(
            F.zip_with(blocks, scan(F.transform(blocks, total), F.lit(0)), scan)
        )

    return let(let(numbers, split_into_blocks), scan_blocks)
