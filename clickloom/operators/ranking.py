"""Ranking within groups of any size.

A plain window sends an entire group to one task. This module splits large groups into ordered buckets
and derives each bucket's row offset from a small table of bucket sizes.

Functions that require a *low-cardinality* ``by`` broadcast that table. They are meant for keys such as
cohort, class or domain, whose cardinality does not grow with the data. Grouping columns must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    exists,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    spark_partition_id,
    sqrt,
)

from clickloom.operators.joins import order_keys_for_sort, find_hot_keys
from clickloom.session import get_shuffle_partitions
from clickloom.sources.workspace import materialize

SortOrder = Sequence[Column | str]

MAX_BUCKET_BITS = 18
COPIES_PER_CHUNK = 10_000


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    limit: int,
    name: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in column ``name``.

    Spark applies the limit within each input partition before the shuffle, so a skewed group is
    already small when it reaches its task. That optimization only applies up to
    ``windowGroupLimitThreshold``; above it, the per-partition limit is applied explicitly.
    """

    def apply_limit(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*order_keys_for_sort(group_cols)).orderBy(*order)
        )
        return rows.withColumn(name, row_number).filter(col(name) <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = apply_limit(
            df.withColumn("_source", spark_partition_id()), ["_source", *by]
        ).drop("_source", name)
    return apply_limit(df, by)


def assign_range_buckets(
    df: DataFrame, by: Sequence[str], order: SortOrder
) -> DataFrame:
    """Range-partition and sort rows into evenly sized buckets. ``by`` must be low-cardinality.

    Adds ``_bucket`` and ``_row``, which increases within each bucket. The result is materialized
    because range bounds are sampled and would otherwise differ between evaluations.
    """
    # Including the input partition ID in the range key lets a long run of equal rows span several buckets.
    # An explicit partition count stops AQE from coalescing highly compressible buckets into one task.
    with_partition_id = df.withColumn("_source", spark_partition_id())
    partitioned = with_partition_id.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *by, *order, "_source"
    )
    sorted_df = partitioned.drop("_source").sortWithinPartitions(*by, *order)
    bucket_cols = {
        "_bucket": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(bucket_cols), "sorted")


def assign_random_buckets(df: DataFrame, random_key: Column) -> DataFrame:
    """Add ``random_key`` as ``_ticket`` and its high bits as ``_bucket``. The key is uniform, so no sort is needed."""
    bucket_bits = min(
        get_shuffle_partitions(df.sparkSession).bit_length() + 3, MAX_BUCKET_BITS
    )
    return df.withColumn("_ticket", random_key).withColumn(
        "_bucket", shiftright("_ticket", 64 - bucket_bits)
    )


def _bucket_offsets(
    rows: DataFrame, by: Sequence[str], weight: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute each bucket's weight (``_size``), offset in its group (``_before``) and group weight (``_total``).

    The windows process one row per bucket, regardless of group size.
    """
    group_window = Window.partitionBy(*by)
    sizes = rows.groupBy(*by, "_bucket").agg(F.sum(weight).alias("_size"), *extra_aggs)
    offset = F.sum("_size").over(group_window.orderBy("_bucket")) - col("_size")
    return sizes.withColumns(
        {"_before": offset, "_total": F.sum("_size").over(group_window)}
    )


def number_rows(
    df: DataFrame, by: Sequence[str], order: SortOrder, name: str = "position"
) -> DataFrame:
    """Number the rows of large groups from 1, shuffling the rows only once. ``by`` must be low-cardinality."""
    bucketed = assign_range_buckets(df, by, order)
    offsets = _bucket_offsets(bucketed, by, lit(1), F.min("_row").alias("_first"))
    position = col("_before") + col("_row") - col("_first") + 1
    return bucketed.join(broadcast(offsets), [*by, "_bucket"]).select(
        *df.columns, position.alias(name)
    )


def number_rows_skew_aware(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    name: str = "position",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Number the rows of any number of groups from 1, using range buckets for hot keys and a window for the rest.

    Pass ``probe`` to detect hot keys in a table that has the same groups and is cheaper to scan than ``df``.
    """
    hot_keys = find_hot_keys(df if probe is None else probe, by).select(*by)
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*order_keys_for_sort(by)).orderBy(*order))
        .cast("bigint")
    )
    if hot_keys.isEmpty():
        return df.withColumn(name, row_number)
    non_skewed = df.join(broadcast(hot_keys), list(by), "anti").select(
        *df.columns, row_number.alias(name)
    )
    return non_skewed.unionByName(
        number_rows(df.join(broadcast(hot_keys), list(by), "semi"), by, order, name)
    )


def number_rows_randomly(
    df: DataFrame, by: Sequence[str], random_key: Column, name: str = "position"
) -> DataFrame:
    """Number the rows of large groups from 1 in ``random_key`` order. ``by`` must be low-cardinality."""
    bucketed = assign_random_buckets(df, random_key)
    row_number = F.row_number().over(
        Window.partitionBy("_bucket", *by).orderBy("_ticket")
    )
    with_offsets = bucketed.withColumn("_place", row_number).join(
        broadcast(_bucket_offsets(bucketed, by, lit(1))), [*by, "_bucket"]
    )
    return with_offsets.select(
        *df.columns, (col("_before") + col("_place")).alias(name)
    )


def add_running_total(
    df: DataFrame, random_key: Column, weight: Column, name: str
) -> DataFrame:
    """Add the cumulative sum of ``weight`` in ``random_key`` order, including the current row."""
    bucketed = assign_random_buckets(df, random_key)
    running_window = (
        Window.partitionBy("_bucket")
        .orderBy("_ticket", *df.columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed = bucketed.withColumn("_own", F.sum(weight).over(running_window))
    with_offsets = summed.join(
        broadcast(_bucket_offsets(bucketed, [], weight)), "_bucket"
    )
    return with_offsets.select(*df.columns, (col("_before") + col("_own")).alias(name))


def select_rows_at_ranks(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    ranks_fn: Callable[[Column], Column],
    weight: Column | None = None,
    may_repeat: bool = False,
) -> DataFrame:
    """Select the rows at a few 1-based ranks from bucketed input. ``by`` must be low-cardinality.

    ``ranks_fn`` maps a group's size to an array of target ranks; an out-of-range rank yields no
    row. A row with a ``weight`` spans that many ranks. Only buckets that contain a target rank
    are shuffled. If ``may_repeat`` is set, duplicates are first aggregated into one weighted row.
    Returns ``by``, ``order``, ``_pick`` (the 0-based index into the rank array) and ``_total``.
    """
    weight = lit(1) if weight is None else weight
    offset = col("_before")
    offsets = _bucket_offsets(rows, by, weight).withColumn(
        "_ranks", ranks_fn(col("_total"))
    )
    target_buckets = offsets.filter(
        exists("_ranks", lambda rank: rank.between(offset + 1, offset + col("_size")))
    )
    candidates = rows.join(broadcast(target_buckets), [*by, "_bucket"]).withColumn(
        "_weight", weight
    )
    if may_repeat:
        grouped = candidates.groupBy(
            *by, "_bucket", "_before", "_total", "_ranks", *order
        )
        candidates = grouped.agg(F.sum("_weight").alias("_weight"))
    running_window = (
        Window.partitionBy("_bucket", *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        candidates.withColumn("_last", offset + F.sum("_weight").over(running_window))
        .select("*", posexplode("_ranks").alias("_pick", "_rank"))
        .filter("_rank BETWEEN _last - _weight + 1 AND _last")
        .select(*by, *order, "_pick", "_total")
    )


def number_duplicates(df: DataFrame, name: str = "copy") -> DataFrame:
    """Number duplicate rows from 1, giving each row a unique key that is independent of input order.

    Duplicates are counted before the shuffle and exploded again after it. Very frequent rows are
    exploded in chunks across many tasks.
    """
    count = col("_copies")
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    one = lit(1).cast("bigint")
    # The square root keeps both the chunk size and the number of chunks small for any duplicate count.
    chunk_size = greatest(ceil(sqrt(count)), lit(COPIES_PER_CHUNK))
    single_chunk = counted.filter(count <= COPIES_PER_CHUNK).withColumn("_start", one)
    multi_chunk = (
        counted.filter(count > COPIES_PER_CHUNK)
        .withColumn("_start", explode(sequence(one, count, chunk_size)))
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_start")
    )
    copy_numbers = sequence("_start", least(col("_start") + chunk_size - 1, count))
    return single_chunk.unionByName(multi_chunk).select(
        *df.columns, explode(copy_numbers).alias(name)
    )
