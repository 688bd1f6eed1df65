"""Building blocks for column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def array_sum(numbers: Column) -> Column:
    """Return the sum of an array as a double, or 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sums or maxima of an array of non-negative integers.

    Uses a Hillis-Steele scan, because appending one element at a time would be quadratic.
    """

    def scan_step(values: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            values,
            lambda value, i: combine(
                value, F.coalesce(F.get(values, i - stride), F.lit(0))
            ),
        )

    def get_exponents(values: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))

    return bind_once(
        numbers, lambda values: F.aggregate(get_exponents(values), values, scan_step)
    )
