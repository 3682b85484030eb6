"""Array expressions that are not built into Spark."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    length,
    lit,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. A lambda would otherwise re-evaluate it per array element."""
    return transform(array(value), lambda x: body(x))[0]


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute the inclusive prefix scan of an array (a cumulative sum by default).

    The offset doubles at each step, so the cost is O(n log n). Appending to an accumulator would be O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= offset, combine(acc[i - offset], x)).otherwise(x),
        )

    return let(
        values,
        lambda initial: aggregate(
            index_range(length(F.bin(size(initial)))), initial, scan_step
        ),
    )
