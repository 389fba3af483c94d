"""Shared operator helpers for document keys, row filtering and replication, and group sizing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from clickloom.operators.ranking import top_n_per_group
from clickloom.session import get_shuffle_partitions

MAX_DOC_ID = 2**63 - 1
DOC_KEY = ["doc", "checksum"]

COPIES_PER_CHUNK = 1024
# Caps a Bloom filter at 8 MB, which stays useful up to about 20 million checksums.
MAX_BLOOM_WORDS = 1 << 20


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def text_checksum() -> Column:
    return xxhash64(text_or_empty())


def doc_key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` columns, used to join results back to a row even if its id is null or duplicated."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID))
    return [doc_id.alias("doc"), text_checksum().alias("checksum")]


def row_tiebreaker(row: Column) -> Column:
    """Return a sort key that breaks ties between rows with the same ``DOC_KEY``. ``row`` is a struct of all columns."""
    return row.dropFields("text").cast("string")


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``DOC_KEY`` in ``keys``."""
    keyed_rows = docs.select(*doc_key_columns(), struct("*").alias("row"))
    deduplicated = top_n_per_group(keyed_rows, DOC_KEY, [row_tiebreaker(col("row"))], 1)
    return deduplicated.join(keys.select(*DOC_KEY).distinct(), DOC_KEY, "semi").select(
        "row.*"
    )


def bloom_might_contain(checksums: DataFrame) -> Column:
    """Build a Bloom filter predicate on ``checksum`` from a materialized table.

    There are no false negatives, and few false positives until the filter saturates. Apply it before joining with
    that table to avoid shuffling texts that cannot match.
    """
    n_words = min(checksums.count() // 2 + 1, MAX_BLOOM_WORDS)
    word_index = pmod("checksum", lit(n_words)).cast("int").alias("word")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(checksum >> {shift} & 63))" for shift in (46, 52, 58)
        )
    )
    zero_words = checksums.sparkSession.range(n_words).select("id", lit(0))
    words = (
        checksums.select(word_index, mask.alias("bits"))
        .union(zero_words)
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    bitset = words.select(sort_array(collect_list(struct("word", "bits")))["bits"])
    return get(bitset.scalar(), word_index).bitwiseAND(mask) == mask


def replicate_rows(df: DataFrame, max_copies: int) -> DataFrame:
    """Replicate each row ``copies`` times, numbered from 1 in ``copy``. ``max_copies`` is an upper bound on ``copies``.

    When ``max_copies`` is large, a row's copies are generated in chunks spread across tasks.
    """
    first = lit(1).cast("bigint")
    last = col("copies")
    to_replicate = df.filter(last > 0)
    if max_copies > COPIES_PER_CHUNK:
        chunk_size = max(COPIES_PER_CHUNK, math.isqrt(max_copies))
        chunks = to_replicate.withColumn(
            "copy", explode(sequence(first, last, lit(chunk_size)))
        )
        bigint_columns = [
            name for name, data_type in chunks.dtypes if data_type == "bigint"
        ]
        to_replicate = chunks.repartition(
            get_shuffle_partitions(df.sparkSession), *bigint_columns
        )
        first = col("copy")
        last = least(col("copy") + chunk_size - 1, last)
    return to_replicate.withColumn("copy", explode(sequence(first, last)))


def choose_group_count(spark: SparkSession, n_items: int, max_group_size: int) -> int:
    """Return the number of groups needed to split ``n_items`` into groups of at most ``max_group_size``.

    Groups are made up to 64 times smaller so that each shuffle partition can get one.
    """
    return max(
        2,
        math.ceil(n_items / max_group_size),
        min(get_shuffle_partitions(spark), 64 * n_items // max_group_size),
    )
