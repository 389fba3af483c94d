"""Calibrate class probabilities with isotonic regression, so that predicted probabilities match observed frequencies.

``scored`` has one row per model and user, where the ``by`` columns identify the model. It contains ``prob``, the
1-based true ``label`` or null, and a 1-based ``fold`` for held-out users. Probabilities are quantized to four decimals.
Spark aggregates user counts per step, so each regression fits at most 10,001 points regardless of the number of users.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    greatest,
    lead,
    least,
    lit,
    log,
    posexplode_outer,
    rint,
    row_number,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from clickloom.functions.arrays import scale_vector
from clickloom.functions.numbers import floor_divide
from clickloom.operators.joins import lookup
from clickloom.sources.workspace import materialize

N_PROB_STEPS = 10_000
# Lower bound on each calibrated probability before normalization, so that no class gets zero probability.
MIN_PROBABILITY = 1 / N_PROB_STEPS
# Sentinel fold ID for the calibration map fitted on all folds.
NO_FOLD = 0
STEPS_PER_CELL = 100
CALIBRATION_MAP_SCHEMA = "label int, fold int, step int, value double"


def fit_calibration_maps(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit an isotonic regression from class probability to observed frequency per model, ``label`` and ``fold``.

    Each fold's map is fitted on the labelled users of all other folds, if any. The ``NO_FOLD`` map uses all folds.
    A map is stored as (``step``, ``value``) knots: it is linear between knots and constant outside their range.
    """
    class_probs = _explode_class_probs(
        scored.filter("label IS NOT NULL AND fold IS NOT NULL")
    )
    count_aggs = [
        F.count("*").alias("n"),
        count_if(col("label") == col("_class")).alias("hits"),
    ]
    counts = (
        class_probs.groupBy(*by, "_class", "fold", "_step")
        .agg(*count_aggs)
        .withColumnRenamed("_class", "label")
    )

    def fit_group(points: pa.Table) -> pa.Table:
        folds, steps, sizes, hits = (
            points[name].to_numpy() for name in ("fold", "_step", "n", "hits")
        )
        knots = []
        for fold in [NO_FOLD, *np.unique(folds).tolist()]:
            n, positives = (
                np.bincount(steps, count * (folds != fold)).astype(int)
                for count in (sizes, hits)
            )
            observed = np.flatnonzero(n)
            knots += [
                (fold, *knot)
                for knot in compute_isotonic_knots(
                    np.stack([observed, n[observed], positives[observed]], 1).tolist()
                )
            ]
        fold, step, value = zip(*knots)
        group_keys = points.select([*by, "label"]).take([0] * len(knots))
        knot_arrays = [
            pa.array(fold, pa.int32()),
            pa.array(step, pa.int32()),
            pa.array(value),
        ]
        return pa.table(
            [*group_keys.columns, *knot_arrays],
            [*group_keys.column_names, "fold", "step", "value"],
        )

    key_fields = [
        f"`{name}` {data_type}" for name, data_type in scored.select(*by).dtypes
    ]
    return counts.groupBy(*by, "label").applyInArrow(
        fit_group, ", ".join([*key_fields, CALIBRATION_MAP_SCHEMA])
    )


def compute_isotonic_knots(
    points: Iterable[Sequence[int]],
) -> Iterator[tuple[int, float]]:
    """Run the pool adjacent violators algorithm (PAVA) using integer arithmetic.

    ``points`` are (step, users, positives) triples sorted by step. Return (step, value) for each block's endpoints.
    """
    blocks: list[tuple[int, int, int, int]] = []
    for last, users, positives in points:
        first = last
        while blocks and blocks[-1][3] * users >= positives * blocks[-1][2]:
            first, _, prev_users, prev_positives = blocks.pop()
            users, positives = users + prev_users, positives + prev_positives
        blocks.append((first, last, users, positives))
    return (
        (step, positives / users)
        for *endpoints, users, positives in blocks
        for step in sorted(set(endpoints))
    )


def apply_calibration_maps(
    scored: DataFrame, maps: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add ``calibrated``: the mapped class probabilities, floored at ``MIN_PROBABILITY`` and normalized to sum to 1.

    Users with a fold get the out-of-fold maps; other users get the maps fitted on all folds.
    The result is null if no map exists.
    """
    group_columns = scored.drop("prob").columns
    segment_keys = {
        "_fold": coalesce("fold", lit(NO_FOLD)),
        "_cell": floor_divide(col("_step"), STEPS_PER_CELL),
    }
    class_probs = lookup(
        _explode_class_probs(scored).withColumns(segment_keys),
        _build_linear_segments(maps, by),
        [*by, "_class", *segment_keys],
        "left",
    )
    segment = try_element_at(
        F.filter("_segments", lambda entry: entry["first"] <= col("_step")), lit(-1)
    )
    offset = greatest(col("_step") - col("_segment.step"), lit(0))
    mapped = col("_segment.value") + col("_segment.slope") * offset
    entry = struct(
        "_class",
        "_prob",
        when(mapped < MIN_PROBABILITY, MIN_PROBABILITY)
        .otherwise(mapped)
        .alias("mapped"),
    )
    sorted_entries = sort_array(collect_list(entry))
    users = (
        class_probs.withColumn("_segment", segment)
        .groupBy(*group_columns)
        .agg(sorted_entries.alias("_all"))
    )
    total = aggregate("_all.mapped", lit(0.0), lambda acc, value: acc + value)
    calibrated = when(total.isNotNull(), scale_vector(col("_all.mapped"), 1 / total))
    return users.withColumn("prob", col("_all._prob")).select(
        *scored.columns, calibrated.alias("calibrated")
    )


def reliability(
    calibrated: DataFrame, by: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compare predicted and observed rates per group, class ``label`` and ``bin`` of the uncalibrated probability.

    ``n_users`` counts the bin's labelled, calibrated users, and ``rate`` is the fraction that belong to the class.
    ``mean_before`` and ``mean_after`` are their mean probabilities before and after calibration.
    ``loss_before`` and ``loss_after`` are the cross-entropy of the whole group.
    """
    class_probs = _explode_class_probs(
        calibrated.filter("label IS NOT NULL AND calibrated IS NOT NULL")
    )
    probs = {
        "before": col("_step") / N_PROB_STEPS,
        "after": get("calibrated", col("_class") - 1),
    }
    losses = {
        "before": -log(greatest(probs["before"], lit(MIN_PROBABILITY))),
        "after": -log(probs["after"]),
    }
    is_true_class = col("label") == col("_class")
    bin_index = least(
        floor_divide(col("_step") * n_bins, N_PROB_STEPS), lit(n_bins - 1)
    ).cast("int")
    bins = class_probs.groupBy(*by, "_class", bin_index.alias("bin")).agg(
        F.count("*").alias("n_users"),
        avg(is_true_class.cast("int")).alias("rate"),
        *[avg(prob).alias(f"mean_{stage}") for stage, prob in probs.items()],
        *[
            F.sum(when(is_true_class, loss)).alias(f"loss_{stage}")
            for stage, loss in losses.items()
        ],
        count_if(is_true_class).alias("_true"),
    )
    window = Window.partitionBy(*by)
    mean_losses = {
        f"loss_{stage}": F.sum(f"loss_{stage}").over(window)
        / F.sum("_true").over(window)
        for stage in losses
    }
    return (
        bins.withColumns(mean_losses).withColumnRenamed("_class", "label").drop("_true")
    )


def _explode_class_probs(scored: DataFrame) -> DataFrame:
    """Explode ``prob`` into one row per 1-based ``_class``, with its ``_prob`` and quantized ``_step``."""
    # With a non-outer explode, Spark would infer a filter on ``prob`` and run the model on rows that are dropped later.
    exploded = scored.select(
        *scored.drop("prob").columns, posexplode_outer("prob").alias("_class", "_prob")
    )
    return exploded.withColumns(
        {
            "_class": col("_class") + 1,
            "_step": rint(col("_prob") * N_PROB_STEPS).cast("int"),
        }
    )


def _build_linear_segments(maps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build each map's linear segments, grouped by every ``_cell`` (bucket of steps) that they overlap."""
    window = Window.partitionBy(*by, "label", "fold").orderBy("step")

    def diff_to_next(name: str) -> Column:
        return lead(name).over(window) - col(name)

    segments = maps.withColumns(
        {
            "first": when(row_number().over(window) == 1, 0).otherwise(col("step")),
            "last": coalesce(lead("step").over(window) - 1, lit(N_PROB_STEPS)),
            "slope": zeroifnull(diff_to_next("value") / diff_to_next("step")),
        }
    )
    cell = explode(
        sequence(
            *[floor_divide(col(bound), STEPS_PER_CELL) for bound in ("first", "last")]
        )
    )
    bucketed = segments.withColumn("_cell", cell).withColumnsRenamed(
        {"label": "_class", "fold": "_fold"}
    )
    sorted_segments = sort_array(
        collect_list(struct("first", "step", "value", "slope"))
    ).alias("_segments")
    return materialize(
        bucketed.groupBy(*by, "_class", "_fold", "_cell").agg(sorted_segments),
        "map-segments",
    )
