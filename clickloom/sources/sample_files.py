"""Training samples stored as headerless, space-separated text.

A dense sample contains the user id, the features and one label flag per class. A sequence sample contains
the user id, the padded indexes and sequence length of each domain, the label flags and any side features.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, size, when

from clickloom.defaults import (
    AGE,
    MODEL_TYPES,
    SEED,
    SEQUENCE_LENGTH,
    USER_KEY,
    EMBEDDING_DIM,
)
from clickloom.functions.arrays import is_finite_vector
from clickloom.functions.draws import random_hash
from clickloom.functions.labels import one_hot_to_label
from clickloom.functions.text import (
    DECIMAL_NUMBER,
    ID_DIGITS,
    INT_DIGITS,
    join_fields,
    matches,
    split_fields,
)
from clickloom.operators.joins import order_keys_for_sort
from clickloom.sources.lines import read_numbered_lines


@dataclass(frozen=True)
class SequenceLayout:
    """The field counts of a sequence sample."""

    n_domains: int
    length: int = SEQUENCE_LENGTH
    n_classes: int = AGE.n_classes
    side_width: int = 0

    @property
    def n_integers(self) -> int:
        return self.n_domains * (self.length + 1)


# Layouts for model types that differ from the default of one domain and no side features.
SPECIAL_LAYOUTS = {
    name: SequenceLayout(len(spec.domains), side_width=spec.side_width)
    for name, spec in MODEL_TYPES.items()
    if (len(spec.domains), spec.side_width) != (1, 0)
}


def format_sample_line(fields: Sequence[Column]) -> Column:
    """Format the user id and the elements of the arrays in ``fields`` as one line."""
    return join_fields(array("user_id"), *fields)


def shuffle_samples(
    samples: DataFrame, partition_by: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Shuffle the samples within each output. A user's copies, identified by ``copy_no``, are shuffled independently.

    Without a ``copy_no`` column, input that is already partitioned by user only needs a sort.
    """
    copy_cols = ["copy_no"] if "copy_no" in samples.columns else []
    sort_key = random_hash("sample files", seed, "user_id", *copy_cols)
    return samples.repartition(
        *order_keys_for_sort(USER_KEY), *copy_cols
    ).sortWithinPartitions(*partition_by, sort_key)


def _has_fields(n_integers: int, n_decimals: int) -> Column:
    """Check that ``line`` is an id followed by exactly ``n_integers`` integers and ``n_decimals`` decimals."""
    pattern = f" *+{ID_DIGITS}(?: ++{INT_DIGITS}){{{n_integers}}}+(?: ++{DECIMAL_NUMBER}){{{n_decimals}}}+ *+"
    return matches(col("line"), pattern)


def _parse_numeric_fields(
    lines: DataFrame, is_well_formed: Column, n_integers: Column
) -> DataFrame:
    """Parse ``line`` into ``ok``, ``user_id``, ``integers`` and ``decimals``. Values are null unless all are finite."""
    split_df = lines.withColumn(
        "fields", when(is_well_formed, split_fields(col("line"), " "))
    )
    split_df = split_df.withColumn(
        "decimals",
        F.slice("fields", n_integers + 2, size("fields")).cast("array<float>"),
    )
    parsed_cols = {
        "user_id": get("fields", 0).cast("bigint"),
        "integers": F.slice("fields", 2, n_integers).cast("array<int>"),
        "decimals": col("decimals"),
    }
    validated_df = split_df.withColumn(
        "ok", is_finite_vector(col("decimals"), size("decimals"))
    )
    masked_cols = {name: when(col("ok"), value) for name, value in parsed_cols.items()}
    return validated_df.withColumns(masked_cols).drop("line", "fields")


def _extract_sample_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return (
        df.withColumns(columns)
        .withColumn("label", one_hot_to_label(col("flags")))
        .drop("integers", "decimals")
    )


def parse_dense_samples(
    lines: DataFrame, n_classes: int = AGE.n_classes, width: int = EMBEDDING_DIM
) -> DataFrame:
    """Parse ``line`` into ``ok``, ``user_id``, ``features``, the one-hot ``flags`` and the decoded ``label``."""
    columns = {
        "features": F.slice("decimals", 1, width),
        "flags": F.slice("decimals", width + 1, n_classes),
    }
    return _extract_sample_columns(
        _parse_numeric_fields(lines, _has_fields(0, width + n_classes), lit(0)), columns
    )


def parse_sequence_samples(
    lines: DataFrame,
    layout: SequenceLayout,
    overrides: Sequence[tuple[Column, SequenceLayout]] = (),
) -> DataFrame:
    """Parse ``line`` into ``ok``, ``user_id``, ``idx_1`` to ``idx_n``, ``seq_len``, ``flags``, ``side`` and ``label``.

    Lines that match a condition in ``overrides`` use the corresponding layout instead. Index columns missing
    from a layout are null. The domains are aligned, so ``seq_len`` is taken from the first domain.
    """

    def resolve_by_layout(getter: Callable[[SequenceLayout], Column | int]) -> Column:
        expr = lit(getter(layout))
        for condition, override in overrides:
            expr = when(condition, getter(override)).otherwise(expr)
        return expr

    n_domains = resolve_by_layout(lambda x: x.n_domains)
    length = resolve_by_layout(lambda x: x.length)
    n_classes = resolve_by_layout(lambda x: x.n_classes)
    side_width = resolve_by_layout(lambda x: x.side_width)
    is_well_formed = resolve_by_layout(
        lambda x: _has_fields(x.n_integers, x.n_classes + x.side_width)
    )
    max_domains = max(
        x.n_domains for x in [layout, *[override for _, override in overrides]]
    )
    columns = {
        f"idx_{i + 1}": when(
            i < n_domains, F.slice("integers", i * (length + 1) + 1, length)
        )
        for i in range(max_domains)
    }
    columns |= {
        "seq_len": get("integers", length),
        "flags": F.slice("decimals", 1, n_classes),
        "side": F.slice("decimals", n_classes + 1, side_width),
    }
    return _extract_sample_columns(
        _parse_numeric_fields(
            lines, is_well_formed, resolve_by_layout(lambda x: x.n_integers)
        ),
        columns,
    )


def parse_samples_by_model_type(lines: DataFrame, model_type: Column) -> DataFrame:
    """Parse age samples of mixed model types in a single pass with ``parse_sequence_samples``."""
    overrides = [
        (model_type == name, layout) for name, layout in SPECIAL_LAYOUTS.items()
    ]
    return parse_sequence_samples(lines, SequenceLayout(1), overrides)


def read_dense_samples(
    spark: SparkSession, folder: str, n_classes: int, width: int = EMBEDDING_DIM
) -> DataFrame:
    """Read and parse a folder of dense sample files, keeping each line's ``file_name`` and ``line_no``."""
    return parse_dense_samples(read_numbered_lines(spark, folder), n_classes, width)


def read_sequence_samples(
    spark: SparkSession, folder: str, layout: SequenceLayout
) -> DataFrame:
    """Read and parse a folder of sequence sample files, keeping each line's ``file_name`` and ``line_no``."""
    return parse_sequence_samples(read_numbered_lines(spark, folder), layout)
