"""Null-safe semi-joins and anti-joins against a set of keys.

A key set within the broadcast limit is broadcast. For a larger one, a Bloom filter first rules out nearly all
non-matching rows on the map side. Only the remaining rows are shuffled, with hot keys spread across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    flatten,
    get,
    isnotnull,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
)

from clickloom.defaults import SEED
from clickloom.functions.draws import random_hash
from clickloom.functions.numbers import floor_divide
from clickloom.operators.joins import lookup
from clickloom.session import fits_broadcast
from clickloom.sources.workspace import materialize

# Each key sets this many bits in a single 64-bit word of the Bloom filter.
BITS_PER_KEY = 4
# The false positive rate is about 0.5% at the target load and just under 50% at the maximum load.
KEYS_PER_WORD, MOST_KEYS_PER_WORD = 4, 28
# Cap the filter size, because every task receives a copy.
MAX_FILTER_BYTES = 64 << 20
WORDS_PER_PAGE = 4096


class MembershipSplit(NamedTuple):
    inside: DataFrame
    outside: DataFrame


def flag_matching_rows(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` that is true where a row matches ``keys`` on the ``on`` columns."""
    key_cols = _cast_keys_to_common_type(rows, keys, on)
    join_cols = {
        "_key": struct(*key_cols),
        "_hash": random_hash("membership", SEED, *key_cols),
    }
    key_table = materialize(
        keys.withColumns(join_cols)
        .select(*join_cols, lit(True).alias(name))
        .distinct(),
        "keys",
    )
    might_match = (
        lit(True)
        if fits_broadcast(key_table)
        else _bloom_might_contain(key_table, col("_hash"), join_cols["_hash"])
    )
    joined = lookup(
        rows.filter(might_match).withColumns(join_cols),
        key_table,
        list(join_cols),
        "left",
    ).drop(*join_cols)
    return joined.unionByName(
        rows.filter(~might_match), allowMissingColumns=True
    ).withColumn(name, isnotnull(name))


def split_by_keys(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> MembershipSplit:
    """Split ``rows`` into those that match ``keys`` and those that do not. Duplicate rows are preserved."""
    flagged = flag_matching_rows(rows, keys, on, "_listed")
    return MembershipSplit(
        *[
            flagged.filter(condition).drop("_listed")
            for condition in ("_listed", "NOT _listed")
        ]
    )


def rows_with_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows that match ``keys``, as a null-safe semi-join."""
    return split_by_keys(rows, keys, on).inside


def prefilter_by_keys(
    facts: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Bloom-filter ``facts`` by the keys of a materialized table, without shuffling them. False positives may remain."""
    key_hash = random_hash(
        "membership", SEED, *_cast_keys_to_common_type(facts, table, keys)
    )
    return facts.filter(_bloom_might_contain(table, key_hash, key_hash))


def selective_lookup(
    facts: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a selective inner ``lookup`` against a materialized table, dropping most unmatched facts before any shuffle."""
    return lookup(
        facts if fits_broadcast(table) else prefilter_by_keys(facts, table, keys),
        table,
        keys,
    )


def _cast_keys_to_common_type(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> list[Column]:
    """Cast the join keys to types common to both tables, since a number's hash depends on its type."""
    return [
        col(name).cast(dtype).alias(name)
        for name, dtype in rows.select(*on).union(keys.select(*on)).dtypes
    ]


def _bloom_might_contain(
    table: DataFrame, listed: Column, probe_hash: Column
) -> Column:
    """Build a Bloom filter from the ``listed`` hashes of a materialized table and test ``probe_hash`` against it.

    False positives are possible, but false negatives are not. Returns a literal true if there are
    enough hashes to saturate even the largest filter.
    """
    n_keys = table.count()
    n_words = min(math.ceil(n_keys / KEYS_PER_WORD) + 1, MAX_FILTER_BYTES // 8)
    if n_keys > n_words * MOST_KEYS_PER_WORD:
        return lit(True)

    def word_index(key_hash: Column) -> Column:
        return pmod(shiftright(key_hash, 6 * BITS_PER_KEY), lit(n_words)).cast("int")

    def key_mask(key_hash: Column) -> Column:
        bit_positions = (
            shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(BITS_PER_KEY)
        )
        return reduce(
            lambda acc, mask: acc.bitwiseOR(mask), map(_bit_mask, bit_positions)
        )

    key_bits = table.select(
        word_index(listed).alias("word"), key_mask(listed).alias("bits")
    )
    zero_words = table.sparkSession.range(n_words).select("id", lit(0))
    words = key_bits.union(zero_words).groupBy("word").agg(bit_or("bits").alias("bits"))
    pages = words.groupBy(floor_divide(col("word"), WORDS_PER_PAGE).alias("page")).agg(
        _collect_sorted_bits("word")
    )
    bloom_filter = pages.select(flatten(_collect_sorted_bits("page"))).scalar()
    return get(bloom_filter, word_index(probe_hash)).bitwiseAND(
        key_mask(probe_hash)
    ) == key_mask(probe_hash)


def _bit_mask(place: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), place)


def _collect_sorted_bits(place: str) -> Column:
    return sort_array(collect_list(struct(place, "bits")))["bits"].alias("bits")
