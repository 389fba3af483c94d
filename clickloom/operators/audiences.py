"""Out-of-fold target encoding: features from the age and gender of other users who clicked the same ads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    inline,
    lit,
    map_from_entries,
    pmod,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from clickloom.defaults import TARGETS, TRAIN, USER_KEY
from clickloom.functions.arrays import divide_vector, sum_vectors, zeros
from clickloom.functions.labels import one_hot, valid_label
from clickloom.operators.blocks import PACKED, partition_into_blocks
from clickloom.operators.cleaning import join_clicks_to_ads
from clickloom.operators.joins import order_keys_for_sort, find_hot_keys, lookup
from clickloom.sources.workspace import materialize

# One share per age band, followed by one per gender.
N_CLASS_SHARES = sum(target.n_classes for target in TARGETS.values())
AUDIENCE_KEY = ("domain", "fold", "value")


def build_audience_features(
    clicks: DataFrame,
    ads: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    n_folds: int = 5,
) -> DataFrame:
    """Average the audience class shares of the clicked values, per ``domain`` and user with matched clicks.

    A user's ``fold`` is their id modulo ``n_folds``. A value's audience is the train users in the other folds who
    clicked it and have a valid age and gender. This prevents label leakage within a fold and makes the ``features``
    consistent between train and test users. Of a user's ``n_values`` distinct values, the ``n_known`` that have an
    audience are weighted equally. If there are none, the features are all zeros.
    """
    if n_folds < 2:
        raise ValueError("leaving a user's own fold out takes at least two folds")
    fold = pmod("user_id", lit(n_folds)).cast("int")
    clicked_values_df = materialize(
        _collect_clicked_values(clicks, ads, domains), "clicked-values"
    ).withColumn("fold", fold)
    audiences_df = materialize(
        _out_of_fold_class_shares(clicked_values_df, labels, n_folds), "audiences"
    )
    blocks = partition_into_blocks(
        clicked_values_df,
        [*USER_KEY, "piece"],
        {AUDIENCE_KEY: audiences_df},
        8 * N_CLASS_SHARES,
        fold,
        n_folds,
    )
    user_groups = blocks.lookup(
        blocks.rows(), audiences_df, blocks.requests(AUDIENCE_KEY)
    ).groupBy(*USER_KEY, "domain", "fold")
    totals_df = user_groups.agg(
        count("*").alias("n_values"),
        count("shares").alias("n_known"),
        sum_vectors("shares", N_CLASS_SHARES).alias("sum"),
    )
    return totals_df.withColumn(
        "features", divide_vector(col("sum"), col("n_known"))
    ).drop("sum")


def concat_domain_features(features: DataFrame, domains: Sequence[str]) -> DataFrame:
    """Pivot ``build_audience_features`` output to one row per user, concatenating ``features`` in domain order."""
    domain_features = [
        first(when(col("domain") == domain, col("features")), ignorenulls=True)
        for domain in domains
    ]
    return features.groupBy("user_id", "cohort").agg(
        concat(*domain_features).cast("array<float>").alias("features")
    )


def _collect_clicked_values(
    clicks: DataFrame, ads: DataFrame, domains: Sequence[str]
) -> DataFrame:
    """Collect the distinct clicked values into a ``PACKED`` array per user, ``domain`` and ``piece``.

    ``piece`` is a salt. It is 0 for regular users, and the hash of the value for hot users, who have too many clicks
    for a single task.
    """
    hot_users_df = broadcast(find_hot_keys(clicks, USER_KEY).select(*USER_KEY))
    user_keys = order_keys_for_sort(USER_KEY)

    def get_matched_clicks(how: str) -> DataFrame:
        return join_clicks_to_ads(
            clicks.join(hot_users_df, user_keys, how), ads, domains
        ).select(*USER_KEY, *domains)

    def pack_distinct_values(domain: str) -> Column:
        packed = transform(
            array_distinct(f"clicks.{domain}"),
            lambda value: struct(value.alias("value")),
        )
        return struct(lit(domain).alias("domain"), packed.alias(PACKED))

    user_clicks_df = (
        get_matched_clicks("anti")
        .repartition(*user_keys)
        .groupBy(*user_keys)
        .agg(collect_list(struct(*domains)).alias("clicks"))
    )
    regular_df = user_clicks_df.select(
        *USER_KEY,
        lit(0).alias("piece"),
        inline(array(*map(pack_distinct_values, domains))),
    )
    if hot_users_df.isEmpty():
        return regular_df
    hot_values_df = (
        get_matched_clicks("semi")
        .unpivot(list(USER_KEY), list(domains), "domain", "value")
        .distinct()
    )
    salted_df = hot_values_df.withColumns(
        {"piece": F.hash("value"), PACKED: array(struct("value"))}
    )
    return regular_df.unionByName(salted_df.drop("value"))


def _out_of_fold_class_shares(
    clicked_values_df: DataFrame, labels: DataFrame, n_folds: int
) -> DataFrame:
    """Compute class ``shares`` per domain, value and fold from the labelled users in all other folds, if any."""
    valid_labels_df = labels.withColumns(
        {name: valid_label(col(name), target) for name, target in TARGETS.items()}
    ).dropna()
    # The last flag is always 1, so its sum is the user count.
    flags = concat(
        *[one_hot(col(name) - 1, target.n_classes) for name, target in TARGETS.items()],
        lit([1]),
    )
    labelled_df = lookup(
        clicked_values_df.filter(col("cohort") == TRAIN), valid_labels_df, ["user_id"]
    ).withColumn("flags", flags)
    labelled_df = labelled_df.select("domain", "fold", "flags", inline(PACKED))
    fold_counts_df = labelled_df.groupBy("domain", "value", "fold").agg(
        sum_vectors("flags", N_CLASS_SHARES + 1).alias("own")
    )
    counts_by_fold = map_from_entries(collect_list(struct("fold", "own"))).alias(
        "by_fold"
    )
    value_counts_df = fold_counts_df.groupBy("domain", "value").agg(
        sum_vectors("own", N_CLASS_SHARES + 1).alias("everyone"), counts_by_fold
    )
    in_fold_counts = coalesce(
        try_element_at("by_fold", "fold"), zeros(N_CLASS_SHARES + 1, "double")
    )
    out_of_fold_counts = zip_with(
        "everyone", in_fold_counts, lambda total, in_fold: total - in_fold
    )
    out_of_fold_df = value_counts_df.withColumn(
        "fold", explode(lit(list(range(n_folds))))
    ).withColumn("others", out_of_fold_counts)
    audience_size = col("others")[N_CLASS_SHARES]
    shares = divide_vector(F.slice("others", 1, N_CLASS_SHARES), audience_size)
    return out_of_fold_df.filter(audience_size > 0).select(
        "domain", "fold", "value", shares.alias("shares")
    )
