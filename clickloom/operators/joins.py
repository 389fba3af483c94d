"""Join a large, skewed fact table to a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    zeroifnull,
)

from clickloom.defaults import SEED
from clickloom.session import (
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)
from clickloom.sources.workspace import materialize

# Fraction of rows sampled to detect hot keys. It affects partitioning only, never results.
SKEW_SAMPLE_FRACTION = 0.02
# A key is hot if its rows exceed 1 / SLOTS_PER_PARTITION of an average shuffle partition.
SLOTS_PER_PARTITION = 4
SALT_COLUMN = "_salt"
# Maximum size of a stored table per shuffle partition for it to be the in-memory build side of a shuffle hash join.
HASHED_BYTES_PER_PARTITION = 2 << 20

HotKeyProvider = Callable[[], DataFrame]


def order_keys_for_sort(keys: Sequence[str]) -> list[str]:
    """Reverse keys listed from coarse to fine, such as cohort and user, to speed up sorting.

    Spark sorts on a prefix of the first key and compares whole rows only where prefixes tie.
    """
    return list(reversed(keys))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], n_tasks: int | None = None
) -> DataFrame:
    """Return the keys too frequent for a single task, each with its salt count in ``_ways``.

    ``n_tasks`` defaults to the number of shuffle partitions. Each hot key has more than one slot's share of the rows,
    so there are fewer hot keys than slots and the result is safe to broadcast.
    """
    n_slots = SLOTS_PER_PARTITION * (n_tasks or get_shuffle_partitions(df.sparkSession))
    counts = df.select(*keys).sample(SKEW_SAMPLE_FRACTION, SEED).groupBy(*keys).count()
    n_salts = ceil(
        col("count") * n_slots / counts.select(F.sum("count")).scalar()
    ).cast("int")
    return materialize(
        counts.select(*keys, n_salts.alias("_ways")).filter("_ways > 1").repartition(1),
        "hot-keys",
    )


def memoize_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeyProvider:
    """Return a provider that runs ``find_hot_keys`` on first use and caches the result for later lookups."""
    return cache(lambda: find_hot_keys(df, keys))


def lookup(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probe: DataFrame | HotKeyProvider | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Join ``facts`` to ``table``, which has one row per key. ``how`` is inner, left, semi or anti.

    A table within the session's broadcast threshold is broadcast. Otherwise both sides are shuffled,
    with each hot key salted across several tasks and its table row replicated to each of them.
    Hot keys are detected in ``facts``, unless ``probe`` is a cheaper table with the same keys or a provider
    from ``memoize_hot_keys``. When ``facts`` is much larger than the table, set ``hashed`` to avoid sorting it:
    a shuffle hash join is then used, provided the table's partitions are small.
    """
    added_columns = (
        []
        if how in ("semi", "anti")
        else [name for name in table.columns if name not in keys]
    )
    if fits_broadcast(table):
        return facts.join(broadcast(table), list(keys), how).select(
            *facts.columns, *added_columns
        )
    hot_keys = (
        probe()
        if callable(probe)
        else find_hot_keys(facts if probe is None else probe, keys)
    )
    replicated = replicate_for_salts(table, hot_keys, keys)
    if hashed and estimate_size_bytes(
        table
    ) <= HASHED_BYTES_PER_PARTITION * get_shuffle_partitions(table.sparkSession):
        replicated = replicated.hint("shuffle_hash")
    joined = salt_hot_keys(facts, hot_keys, keys).join(
        replicated, [*order_keys_for_sort(keys), SALT_COLUMN], how
    )
    return joined.select(*facts.columns, *added_columns)


def lookup_and_materialize(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run ``lookup`` and materialize the result if the join needs a shuffle, so that repeated reads are cheap."""
    joined = lookup(facts, table, keys, how, probe)
    return joined if fits_broadcast(table) else materialize(joined, "joined")


def salt_hot_keys(
    facts: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``SALT_COLUMN``, spreading each hot key's rows across ``_ways`` salt values. Other keys get salt 0."""
    # The salt is deterministic across task retries. The partition ID is hashed too, so that duplicate rows also spread.
    integer_columns = [
        name for name, data_type in facts.dtypes if data_type in ("int", "bigint")
    ]
    salt = pmod(F.hash(spark_partition_id(), *integer_columns), _salt_count())
    return facts.join(broadcast(hot_keys), list(keys), "left").select(
        *facts.columns, zeroifnull(salt).alias(SALT_COLUMN)
    )


def replicate_for_salts(
    table: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row once per salt value that ``salt_hot_keys`` can assign to its key."""
    salts = explode(sequence(lit(0), _salt_count() - 1))
    return table.join(broadcast(hot_keys), list(keys), "left").select(
        *table.columns, salts.alias(SALT_COLUMN)
    )


def _salt_count() -> Column:
    return coalesce("_ways", lit(1))
