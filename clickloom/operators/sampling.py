"""Deterministic, exact-size random sampling that is independent of input row order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    when,
)

from clickloom.defaults import SEED
from clickloom.functions.draws import sample_distinct_ranks, random_hash
from clickloom.functions.numbers import divide_half_even, floor_divide, rounded_share
from clickloom.operators.ranking import (
    top_n_per_group,
    number_rows_randomly,
    number_duplicates,
    assign_random_buckets,
    select_rows_at_ranks,
)
from clickloom.session import small_tasks
from clickloom.sources.workspace import materialize

# Each fraction applies to the users remaining after the preceding splits.
TWO_WAY_SPLIT = {"tr": 0.9, "va": 1.0}
THREE_WAY_SPLIT = {"tr": 0.9, "va_1": 0.5, "va_2": 1.0}


def cap_per_key(
    df: DataFrame, by: Sequence[str], limit: int, seed: int = SEED
) -> DataFrame:
    """Downsample each group larger than ``limit`` to exactly ``limit`` rows, leaving other groups unchanged.

    Duplicate rows are sampled as separate rows.
    """
    with_random_key = number_duplicates(df, "_copy").select(
        *df.columns, random_hash("cap", seed, *df.columns, "_copy").alias("_ticket")
    )
    return top_n_per_group(with_random_key, by, ["_ticket"], limit, "_place").drop(
        "_ticket", "_place"
    )


def sample_rows(
    df: DataFrame, by: Sequence[str], count: int, seed: int = SEED
) -> DataFrame:
    """Sample ``count`` rows per group, or all if fewer, numbered in ``draw_no``. ``by`` must be low-cardinality.

    Ranks are sampled first and then looked up, so the table is scanned twice but not fully shuffled.
    """
    if count < 1:
        raise ValueError("count must be positive")
    value_cols = [name for name in df.columns if name not in by]
    bucketed = assign_random_buckets(df, random_hash("sample order", seed, *df.columns))
    group_seed = random_hash("sample", seed, *by)
    sampled = select_rows_at_ranks(
        bucketed,
        by,
        value_cols,
        lambda total: sample_distinct_ranks(group_seed, count, total),
        may_repeat=True,
    )
    return sampled.select(*by, (col("_pick") + 1).alias("draw_no"), *value_cols)


def shuffle_rows(
    df: DataFrame, by: Sequence[str], id_cols: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add ``position``, a random permutation of 1..N within each group. ``by`` must be low-cardinality."""
    return number_rows_randomly(df, by, random_hash("shuffle", seed, *id_cols))


def assign_folds(users: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Assign a random 1-based ``fold`` to a table with one row per user. Fold sizes differ by at most one."""
    if n_folds < 2:
        raise ValueError("cross-validation takes at least two folds")
    fold = ((col("position") - 1) % n_folds + 1).cast("int")
    return shuffle_rows(users, [], ["user_id"], seed).select(
        *users.columns, fold.alias("fold")
    )


class SplitRule(NamedTuple):
    """A serializable random split. A user belongs to the first split whose threshold their hash does not exceed."""

    seed: int
    cuts: dict[str, int]
    rest: str

    def column(self) -> Column:
        """Return an expression that maps ``user_id`` to its split name. It works on any user table without a join."""
        split = lit(self.rest)
        for name, threshold in reversed(self.cuts.items()):
            split = when(
                random_hash("split", self.seed, "user_id") <= threshold, name
            ).otherwise(split)
        return split


def fit_split_rule(
    users: DataFrame, fractions: Mapping[str, float], seed: int = SEED
) -> SplitRule:
    """Fit a rule that randomly divides the distinct ``users`` into exact-size splits, rounding half to even."""
    *leading_splits, last_split = fractions

    def boundary_ranks(total: Column) -> Column:
        cumulative_sizes = [lit(0)]
        for name in leading_splits:
            cumulative_sizes.append(
                cumulative_sizes[-1]
                + rounded_share(total - cumulative_sizes[-1], fractions[name])
            )
        return array(*cumulative_sizes[1:])

    random_key = random_hash("split", seed, "user_id")
    boundary_rows = select_rows_at_ranks(
        assign_random_buckets(users.select("user_id"), random_key),
        [],
        ["_ticket"],
        boundary_ranks,
    )
    thresholds = sorted(boundary_rows.select("_pick", "_ticket").collect())
    return SplitRule(
        seed,
        {leading_splits[index]: threshold for index, threshold in thresholds},
        last_split,
    )


def resample(
    df: DataFrame, by: Sequence[str], factor: float, seed: int = SEED
) -> DataFrame:
    """Upsample or downsample each group by ``factor``, using full copies plus an exact-size sample.

    ``by`` must be low-cardinality. Duplicate rows are sampled as separate rows, and ``copy_no``
    numbers each row's copies from 1.
    """
    # Use small tasks, because counting duplicates holds nearly all of a task's rows in a hash table.
    with small_tasks(df.sparkSession, df.count()):
        numbered = materialize(number_duplicates(df, "_copy"), "numbered-copies")
    bucketed = assign_random_buckets(
        numbered, random_hash("resample", seed, *df.columns, "_copy")
    )
    return _replicate_rows(bucketed, by, lit(_to_percent(factor))).select(
        *df.columns, "copy_no"
    )


def rebalance_classes(
    df: DataFrame,
    label: str,
    factors: Mapping[int, float],
    id_cols: Sequence[str],
    seed: int = SEED,
) -> DataFrame:
    """Resample each class by its own factor, as in ``resample``. ``id_cols`` must uniquely identify each row.

    Classes without a factor are dropped.
    """
    filtered = df.filter(col(label).isin(*factors))
    if all(factor == 1 for factor in factors.values()):
        return filtered.withColumn("copy_no", lit(1))
    percent = coalesce(
        *[
            when(col(label) == value, _to_percent(factor))
            for value, factor in factors.items()
        ]
    )
    bucketed = assign_random_buckets(filtered, random_hash("resample", seed, *id_cols))
    return _replicate_rows(bucketed, [label], percent).select(*df.columns, "copy_no")


def _to_percent(factor: float) -> int:
    if factor < 0:
        raise ValueError(f"a resampling factor cannot be negative: {factor}")
    return round(factor * 100)


def _replicate_rows(df: DataFrame, by: Sequence[str], percent: Column) -> DataFrame:
    """Emit each row ``percent // 100`` times, and fill the remainder with the rows that have the lowest ``_ticket``."""
    boundary_rows = select_rows_at_ranks(
        df,
        by,
        ["_ticket"],
        lambda total: array(divide_half_even(total * (percent % 100), 100)),
    )
    thresholds = boundary_rows.select(*by, col("_ticket").alias("_cut"))
    df = (
        df.join(broadcast(thresholds), list(by), "left")
        if by
        else df.withColumn("_cut", thresholds.scalar())
    )
    has_extra_copy = (col("_ticket") <= col("_cut")).eqNullSafe(True)
    n_copies = (floor_divide(percent, 100) + has_extra_copy.cast("int")).cast("int")
    return df.withColumn(
        "copy_no", explode(when(n_copies > 0, sequence(lit(1), n_copies)))
    )
