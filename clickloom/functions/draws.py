"""Deterministic, hash-based random values.

``rand`` depends on how rows are partitioned, so a retried task may produce different values. These functions
hash each row's own values instead, so results are reproducible across runs and independent of row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    col,
    greatest,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)


def random_hash(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed 64-bit hash of the keys. Different salts give independent values.

    Over a single integer column the hash is one-to-one, so distinct ids never collide.
    """
    columns = [col(column) if isinstance(column, str) else column for column in keys]
    # xxhash64 skips nulls; without the null flags, (1, null) and (null, 1) would collide.
    return xxhash64(
        lit(f"{salt}/{seed}"), *columns, *[column.isNull() for column in columns]
    )


def random_vector(
    salt: str, seed: int, keys: Sequence[str], width: int, bound: float
) -> Column:
    """Return ``width`` floats uniformly distributed over the open interval ``(-bound, bound)``."""
    n_steps = 2**22

    def random_element(position: Column) -> Column:
        step = pmod(random_hash(salt, seed, *keys, position), lit(n_steps))
        return ((step + 0.5) * (2 * bound / n_steps) - bound).cast("float")

    return transform(sequence(lit(1), lit(width)), random_element)


def sample_distinct_ranks(seed_hash: Column, count: int, total: Column) -> Column:
    """Sample ``count`` ranks from 1..total uniformly without replacement, or return all if there are fewer.

    Uses Floyd's sampling algorithm, with ``seed_hash`` as the source of randomness.
    """

    def add_rank(sampled: Column, upper_bound: Column) -> Column:
        candidate = pmod(xxhash64(seed_hash, upper_bound), upper_bound) + 1
        return array_append(
            sampled,
            when(array_contains(sampled, candidate), upper_bound).otherwise(candidate),
        )

    upper_bounds = sequence(greatest(total - count + 1, lit(1)), total)
    return aggregate(upper_bounds, array().cast("array<bigint>"), add_rank)
