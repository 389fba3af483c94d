"""Column expressions for sequences and vectors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_prepend,
    array_repeat,
    concat,
    expr,
    forall,
    get,
    greatest,
    lit,
    size,
    transform,
    zip_with,
)

from clickloom.defaults import CLS_INDEX, PAD_INDEX
from clickloom.functions.numbers import is_finite


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; an array lambda would re-evaluate it for every element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def is_finite_vector(values: Column, width: Column | int) -> Column:
    """Return whether the array contains exactly ``width`` numbers, all finite. Never null."""
    return ((size(values) == width) & forall(values, is_finite)).eqNullSafe(True)


def zeros(width: int, data_type: str = "int") -> Column:
    return array_repeat(lit(0).cast(data_type), width)


def argmax(values: Column) -> Column:
    """Return the 1-based position of the first occurrence of the maximum."""
    return array_position(values, array_max(values)).cast("int")


def add_vectors(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a + b)


def sum_vectors(column: str, width: int) -> Column:
    """Aggregate a vector column into its element-wise sum, treating null as zero.

    Using a built-in sum per element lets Spark partially aggregate hot keys before the shuffle.
    """
    sum_exprs = ", ".join(f"sum(coalesce(`{column}`[{i}], 0F))" for i in range(width))
    return expr(f"array({sum_exprs})")


def scale_vector(values: Column, factor: Column) -> Column:
    return let(
        factor,
        lambda bound_factor: transform(values, lambda value: value * bound_factor),
    )


def divide_vector(values: Column, count: Column) -> Column:
    """Divide a sum of ``count`` vectors to get their mean. The zero vector stays zero when ``count`` is 0."""
    return transform(values, lambda value: value / greatest(count, lit(1)))


def mean_of_vectors(vectors: Column) -> Column:
    """Return the element-wise mean of a non-empty array of double vectors, summed in array order."""
    total = aggregate(F.slice(vectors, 2, size(vectors)), get(vectors, 0), add_vectors)
    return divide_vector(total, size(vectors))


def prepend_cls(indexes: Column) -> Column:
    return array_prepend(indexes, CLS_INDEX)


def pad(indexes: Column, length: int) -> Column:
    """Truncate to the first ``length`` indexes, or right-pad to that length with the padding index."""
    return F.slice(concat(indexes, array_repeat(lit(PAD_INDEX), length)), 1, length)


def drop_position(values: Column, position: Column) -> Column:
    """Remove the element at the 1-based ``position``. A null or out-of-range position leaves the array unchanged."""
    return F.filter(values, lambda _, index: ~position.eqNullSafe(index + 1))
