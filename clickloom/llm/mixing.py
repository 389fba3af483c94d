"""Mix sources to target weights with Poisson resampling, using only built-in DataFrame functions."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    expr,
    floor,
    greatest,
    length,
    lit,
    log,
    map_from_arrays,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from clickloom.defaults import SEED
from clickloom.functions.draws import random_hash
from clickloom.llm.documents import (
    DOC_KEY,
    doc_key_columns,
    row_tiebreaker,
    replicate_rows,
    text_or_empty,
)
from clickloom.operators.joins import lookup
from clickloom.operators.ranking import number_rows_skew_aware
from clickloom.session import get_shuffle_partitions
from clickloom.sources.workspace import materialize

Weights = Mapping[str | None, float]

# Counts more than this many times (stddev + 1) from the mean are too improbable for a 53-bit uniform draw to select.
POISSON_TAIL_WIDTH = 10


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = SEED,
    numbered: bool = True,
) -> DataFrame:
    """Upsample or downsample each ``source`` to its target share of the text, then shuffle the documents globally.

    Each document's copy count is drawn from a Poisson distribution whose mean is its source's rate; see
    ``repetition_rates``. Draws are hashes of source, id, text and seed, so they are deterministic across row orders and
    task retries. Duplicate rows are numbered first so that they are sampled and shuffled independently.

    Returns all columns of ``docs`` and, if ``numbered``, ``copy`` (1-based) and ``shuffle_key``, which overwrite any
    existing columns with those names. Rows are sorted by that key in ascending order, within and across partitions.
    """
    source_stats = _source_stats(docs)
    cdfs = materialize(
        _poisson_cdfs(_with_rates(source_stats, weights, temperature, epochs)),
        "poisson-laws",
    )
    max_copies = cdfs.select(F.max(col("fewest") + size("steps"))).first()[0] or 0
    rows = docs.select(
        *doc_key_columns(),
        _source_key(col("source")).alias("key"),
        struct("*").alias("row"),
    )
    if source_stats.filter("has_twins").isEmpty():
        rows = rows.withColumn("twin", lit(1).cast("bigint"))
    else:
        rows = number_rows_skew_aware(
            rows, ["key", *DOC_KEY], [row_tiebreaker(col("row"))], "twin"
        )
    with_draws = rows.select(
        "key", "row", random_hash("copies", seed, "key", *DOC_KEY, "twin").alias("draw")
    )
    uniform = shiftrightunsigned("draw", 11) / 2.0**53
    copies = col("fewest") + size(
        F.filter("steps", lambda cdf_value: cdf_value <= uniform)
    )
    replicated = replicate_rows(
        lookup(with_draws, cdfs, ["key"]).select("draw", "row", copies.alias("copies")),
        max_copies,
    )

    # Keys are uniformly distributed, so equal-width ranges give balanced partitions without a sampling pass.
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    shuffle_key = col("shuffle_key")
    keyed = replicated.select(
        "row", "copy", random_hash("order", seed, "draw", "copy").alias("shuffle_key")
    )
    partition_id = shiftright(
        (shiftright(shuffle_key, 32) + 2**31) * n_partitions, 32
    ).cast("int")
    shuffled = keyed.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        shuffle_key
    )
    row = (
        col("row").withField("copy", col("copy")).withField("shuffle_key", shuffle_key)
        if numbered
        else col("row")
    )
    return shuffled.select(row.alias("row")).select("row.*")


def repetition_rates(
    docs: DataFrame,
    weights: Weights | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each source's n_chars, target ``share`` of all characters, and the sampling ``rate`` that achieves it.

    The mix is ``epochs`` times the size of the input. Shares are proportional to ``weights``, and unlisted sources get
    a share of 0. Without weights, shares are proportional to source size raised to ``1 / temperature``, which
    upweights small sources. Null is treated as a separate source. A source with no text gets a share of 0.
    """
    return _with_rates(
        _source_stats(docs).drop("has_twins"), weights, temperature, epochs
    )


def _source_stats(docs: DataFrame) -> DataFrame:
    """Return each source's n_chars and ``has_twins``, which flags whether it has duplicate rows (same id and text)."""
    doc_counts = docs.groupBy(
        "source", *doc_key_columns(), length(text_or_empty()).alias("size")
    ).count()
    source_stats = doc_counts.groupBy("source").agg(
        expr("sum(size * count) AS n_chars"), expr("max(count) > 1 AS has_twins")
    )
    return materialize(source_stats, "source-sizes")


def _with_rates(
    source_stats: DataFrame, weights: Weights | None, temperature: float, epochs: float
) -> DataFrame:
    if min(temperature, epochs) <= 0 or not all(
        0 <= weight < math.inf for weight in (weights or {}).values()
    ):
        raise ValueError(
            "temperature and epochs must be positive, and weights finite and not negative"
        )
    n_chars = col("n_chars")
    if weights is None:
        weight = F.pow(n_chars, 1 / temperature)
    else:
        source_keys = array(
            *(_source_key(lit(name).cast("string")) for name in weights)
        ).cast("array<string>")
        weight_map = map_from_arrays(
            source_keys,
            lit([float(value) for value in weights.values()]).cast("array<double>"),
        )
        weight = coalesce(
            when(n_chars > 0, try_element_at(weight_map, _source_key(col("source")))),
            lit(0.0),
        )
    share = zeroifnull(try_divide(weight, source_stats.select(F.sum(weight)).scalar()))
    rate = zeroifnull(
        try_divide(
            col("share") * epochs * source_stats.select(F.sum(n_chars)).scalar(),
            n_chars,
        )
    )
    return source_stats.withColumn("share", share).withColumn("rate", rate)


def _source_key(source: Column) -> Column:
    """Build a non-null join key that distinguishes a null source from an empty string."""
    return coalesce(concat(lit("="), source), lit(""))


def _poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Return a truncated Poisson CDF per source key: the minimum count (``fewest``) and CDF values from it (``steps``).

    Probabilities are accumulated from consecutive ratios in log space to avoid overflow and underflow at large rates.
    """
    rate, copies = col("rate"), col("copies")
    margin = POISSON_TAIL_WIDTH * (sqrt(rate) + 1)
    min_copies = greatest(floor(rate - margin), lit(0))
    counts = explode(sequence(min_copies, ceil(rate + margin)))
    outcomes = rates.filter(rate > 0).select(
        _source_key(col("source")).alias("key"), rate, counts.alias("copies")
    )
    source_window = Window.partitionBy("key")
    log_ratio = when(copies > min_copies, log(rate / copies)).otherwise(0.0)
    return (
        outcomes.withColumn(
            "odds", exp(F.sum(log_ratio).over(source_window.orderBy(copies)))
        )
        .withColumn(
            "step",
            F.sum("odds").over(source_window.orderBy(copies))
            / F.sum("odds").over(source_window),
        )
        .groupBy("key")
        .agg(
            F.min(copies).alias("fewest"),
            sort_array(collect_list("step")).alias("steps"),
        )
    )
