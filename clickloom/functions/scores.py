"""Column expressions for class probabilities, loss functions and majority voting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_max,
    array_remove,
    coalesce,
    exp,
    expm1,
    get,
    lit,
    log,
    size,
    struct,
    transform,
)

from clickloom.functions.arrays import argmax, let


def _subtract_max(logits: Column) -> Column:
    """Shift the logits so that the maximum is 0, which keeps ``exp`` from overflowing."""
    return let(
        array_max(logits).cast("double"),
        lambda max_logit: transform(logits, lambda logit: logit - max_logit),
    )


def _sum_of_exp(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + exp(x))


def softmax(logits: Column) -> Column:
    """Return class probabilities in double precision, numerically stable for logits of any magnitude."""

    def normalise(shifted: Column) -> Column:
        return let(
            _sum_of_exp(shifted),
            lambda total: transform(shifted, lambda value: exp(value) / total),
        )

    return let(_subtract_max(logits), normalise)


def cross_entropy(logits: Column, index: Column) -> Column:
    """Return ``-ln p`` for the 0-based class index. Computed from the logits, so it stays finite when p underflows."""
    return let(
        _subtract_max(logits),
        lambda shifted: log(_sum_of_exp(shifted)) - get(shifted, index),
    )


def focal_loss(logits: Column, index: Column, gamma: float = 2.0) -> Column:
    """Return ``-(1 - p)^gamma ln p`` for the 0-based class index, divided by the number of classes."""
    return let(
        cross_entropy(logits, index),
        lambda loss: F.pow(-expm1(-loss), gamma) * loss / size(logits),
    )


def majority(votes: Column) -> Column:
    """Return the most frequent non-null vote and its count as ``struct(predicted, max_freq)``.

    Ties are broken by first occurrence. If there are no votes, the label is null and the count is 0.
    """

    def select_most_frequent(labels: Column) -> Column:
        counts = transform(
            labels, lambda label: size(votes) - size(array_remove(votes, label))
        )
        return let(
            counts,
            lambda vote_counts: struct(
                get(labels, argmax(vote_counts) - 1).alias("predicted"),
                coalesce(array_max(vote_counts), lit(0)).alias("max_freq"),
            ),
        )

    return let(array_distinct(array_compact(votes)), select_most_frequent)
