"""Column expressions for 1-based labels, 0-based class indexes, one-hot encoding and age groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, exists, get, lit, when

from clickloom.defaults import AGE, AGE_GROUPS, TARGETS, Target
from clickloom.functions.arrays import argmax

UNLABELLED = -1


def map_target(target_name: Column, value_fn: Callable[[Target], Column]) -> Column:
    """Return ``value_fn(target)`` for the target named in each row, or null for an unknown name."""
    return coalesce(
        *[
            when(target_name == name, value_fn(target))
            for name, target in TARGETS.items()
        ]
    )


def class_count(target_name: Column) -> Column:
    return map_target(target_name, lambda target: lit(target.n_classes))


def valid_label(label: Column, target: Target) -> Column:
    """Return the label if it is one of the target's classes, otherwise null."""
    return when(label.between(1, target.n_classes), label)


def class_index(label: Column, target: Target) -> Column:
    """Return the 0-based class index, or null for an invalid label, so 0 never wraps around to the last class."""
    return valid_label(label, target) - 1


def class_index_or_unlabelled(label: Column) -> Column:
    """Return the 0-based class index of a validated label, or -1 for an unlabelled row."""
    return coalesce(label - 1, lit(UNLABELLED))


def age_group(age: Column) -> Column:
    """Map an age band to its coarse group (0 to 4), or null for an invalid band."""
    return get(lit(list(AGE_GROUPS)), class_index(age, AGE))


def one_hot(index: Column, width: int) -> Column:
    """One-hot encode the 0-based ``index`` as an array of length ``width``. A null index gives all zeros."""
    return array(*[index.eqNullSafe(i).cast("int") for i in range(width)])


def one_hot_to_label(flags: Column) -> Column:
    """Decode a one-hot array to its 1-based label, or null if it is all zeros."""
    return when(exists(flags, lambda flag: flag != 0), argmax(flags))
