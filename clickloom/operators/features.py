"""Build per-user labels and side features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_or,
    col,
    concat,
    desc,
    getbit,
    lit,
    when,
)

from clickloom.defaults import (
    AD_KEY,
    AGE,
    GENDER,
    N_AGE_GROUPS,
    SEED,
    SIDE_CATEGORIES,
    TEST,
    TRAIN,
    USER_KEY,
    EMBEDDING_DIM,
    Target,
)
from clickloom.functions.arrays import is_finite_vector, zeros
from clickloom.functions.labels import age_group, class_index, one_hot, valid_label
from clickloom.operators.activity import count_rows_per_key
from clickloom.operators.joins import order_keys_for_sort, lookup
from clickloom.operators.sampling import SplitRule, fit_split_rule

TEST_SPLIT = "te"


def filter_valid_features(features: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Keep users whose ``features`` vector has exactly ``dim`` elements, all finite."""
    return features.filter(is_finite_vector(col("features"), dim))


def encode_labels(labels: DataFrame) -> DataFrame:
    """Encode age, age group and gender as class indexes and one-hot vectors. Invalid labels produce nulls."""
    encodings = [
        ("age_index", "age_onehot", class_index(col("age"), AGE), AGE.n_classes),
        ("age_group", "group_onehot", age_group(col("age")), N_AGE_GROUPS),
        (
            "gender_index",
            "gender_onehot",
            class_index(col("gender"), GENDER),
            GENDER.n_classes,
        ),
    ]
    columns = []
    for index_name, onehot_name, index, n_classes in encodings:
        columns += [
            index.alias(index_name),
            when(index.isNotNull(), one_hot(index, n_classes)).alias(onehot_name),
        ]
    return labels.select("user_id", *columns)


def get_labelled_users(labels: DataFrame, target: Target) -> DataFrame:
    """Return ``cohort``, ``user_id`` and ``label`` for train users with a valid label for the target."""
    label = valid_label(col(target.name), target)
    # A literal cohort would be constant-folded out of the join key, reshuffling users already partitioned by it.
    cohort = when(label.isNotNull(), TRAIN)
    return labels.filter(label.isNotNull()).select(
        cohort.alias("cohort"), "user_id", label.alias("label")
    )


def attach_labels(users: DataFrame, labels: DataFrame, target: Target) -> DataFrame:
    """Add ``label`` to a table with one row per user. It is null for test users and where no valid label exists."""
    return users.join(
        get_labelled_users(labels, target), order_keys_for_sort(USER_KEY), "left"
    ).select(*users.columns, "label")


def drop_unlabelled(users: DataFrame) -> DataFrame:
    """Drop train users without a ``label``, keeping all test users."""
    return users.filter((col("cohort") == TEST) | col("label").isNotNull())


def assign_splits(
    users: DataFrame,
    shares: Mapping[str, float],
    seed: int = SEED,
    population: DataFrame | None = None,
) -> DataFrame:
    """Add ``split``: ``te`` for test users, and a random split for train users.

    The split rule is fitted on ``population``, which defaults to the train users.
    """
    population = (
        users.filter(col("cohort") == TRAIN) if population is None else population
    )
    return apply_split_rule(users, fit_split_rule(population, shares, seed))


def apply_split_rule(users: DataFrame, rule: SplitRule) -> DataFrame:
    """Add ``split``: ``te`` for test users, and the split assigned by ``rule`` for train users."""
    return users.withColumn(
        "split", when(col("cohort") == TRAIN, rule.column()).otherwise(TEST_SPLIT)
    )


def get_top_categories(clicks: DataFrame, ads: DataFrame) -> list[int]:
    """Return the ``SIDE_CATEGORIES`` most clicked product categories."""
    by_category = (
        count_rows_per_key(clicks, "creative_id")
        .join(ads, list(AD_KEY))
        .groupBy("product_category")
    )
    top = (
        by_category.agg(F.sum("n_rows").alias("n"))
        .orderBy(desc("n"), "product_category")
        .limit(SIDE_CATEGORIES)
    )
    return [row.product_category for row in top.collect()]


def build_category_flags(
    clicks: DataFrame, ads: DataFrame, categories: Sequence[int] | None = None
) -> DataFrame:
    """Multi-hot encode ``categories`` for each user with matched clicks. The default is ``get_top_categories``."""
    bitmask = lit(0).cast("bigint")
    for position, category in enumerate(
        get_top_categories(clicks, ads) if categories is None else categories
    ):
        bitmask = when(col("product_category") == category, 1 << position).otherwise(
            bitmask
        )
    click_masks = lookup(clicks, ads.select(*AD_KEY, bitmask.alias("bit")), AD_KEY)
    users = click_masks.groupBy(*USER_KEY).agg(bit_or("bit").alias("bits"))
    flags = array(
        *[
            getbit("bits", lit(position)).cast("int")
            for position in range(SIDE_CATEGORIES)
        ]
    )
    return users.select(*USER_KEY, flags.alias("category_flags"))


def build_side_features(
    clicks: DataFrame,
    ads: DataFrame,
    labels: DataFrame | None,
    gender_export: DataFrame,
    categories: Sequence[int] | None = None,
) -> DataFrame:
    """Build category flags, a flag for gender 2, their feature cross and their concatenation.

    Test users have no labels, so their gender comes from the ``predicted`` column of a gender model's export.
    If ``labels`` is None, the export is used for train users too.
    """
    if labels is None:
        labels = gender_export.select(
            "user_id", col("predicted").alias("gender")
        ).distinct()
    from_labels = labels.filter("gender = 2").select(
        lit(TRAIN).alias("cohort"), "user_id"
    )
    from_export = (
        gender_export.filter("predicted = 2")
        .select(lit(TEST).alias("cohort"), "user_id")
        .distinct()
    )
    gender_flags = from_labels.unionByName(from_export).withColumn(
        "gender_flag", lit(1)
    )
    users = (
        build_category_flags(clicks, ads, categories)
        .join(gender_flags, list(USER_KEY), "left")
        .fillna(0, ["gender_flag"])
    )
    flags = col("category_flags")
    padding = zeros(SIDE_CATEGORIES)
    crossed = when(col("gender_flag") == 0, concat(flags, padding)).otherwise(
        concat(padding, flags)
    )
    return users.withColumns(
        {
            "cross_flags": crossed,
            "concat_flags": array_append(flags, col("gender_flag")),
        }
    )
