"""Exact text deduplication using a tree merge of sorted digest runs.

Each node starts with sorted runs of the digests it has read. In each round, ``fan_in`` neighbouring nodes merge
their runs into one, as in a binomial tree, and combine duplicates into one entry with the smallest identifier. Each
round also partitions the digest range into ``fan_in`` times as many slices, which are merged independently. A task
therefore holds about one node's share of the data at every level, including the root, and a text takes one entry per
run regardless of how many copies it has.

Every merge verifies matching digests against the text length and an independent checksum. Before any row is dropped,
the texts in each duplicate group are also compared byte by byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    floor,
    lit,
    lower,
    nullif,
    octet_length,
    sha2,
    unhex,
)

from clickloom.llm.arrays import GOLDEN_GAMMA, byte_slices, runs
from clickloom.llm.documents import (
    MAX_DOC_ID,
    choose_group_count,
    doc_key_columns,
    select_rows_by_key,
    bloom_might_contain,
    text_checksum,
    text_or_empty,
)
from clickloom.operators.joins import lookup
from clickloom.sources.workspace import materialize, materialize_and_release_shuffles

KeepPolicy = Literal["smallest", "largest"]

ENTRIES_PER_NODE = 500_000

# Texts are keyed by SHA-256 digest. The length and an independent checksum guard against digest collisions.
TEXT_KEY = ["digest", "n_bytes", "checksum"]
ENTRY = np.dtype(
    [
        ("digest", "V32"),
        ("n_bytes", "i8"),
        ("checksum", "i8"),
        ("rank", "i8"),
        ("copies", "i8"),
    ]
)
KEY_BYTES = np.dtype({"names": ["key"], "formats": ["S48"], "itemsize": ENTRY.itemsize})
ENTRY_FIELDS = (
    "digest binary, n_bytes bigint, checksum bigint, rank bigint, copies bigint"
)
RUN_FIELDS = "node bigint, slice bigint, run binary"


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    fan_in: int = 8,
    compare_texts: bool = True,
) -> DataFrame:
    """Group identical texts and mark the ``smallest`` or ``largest`` doc_id in each group as kept.

    Null and empty texts form one group. A null id is kept only if its group has no other id. Duplicate rows each count
    towards the group size and get the same result. ``fan_in`` only affects the number of merge rounds.
    ``compare_texts`` reads the texts a second time and raises on a hash collision; without it, the hashes are trusted.

    Returns one row per input row: doc_id, keep_id, group_size, kept and text_sha256 (lowercase hex).
    """
    digest = lower(F.hex("digest")).alias("text_sha256")
    return _group_duplicates(docs, keep, fan_in, compare_texts).select(
        "doc_id", "keep_id", "group_size", "kept", digest
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    fan_in: int = 8,
    compare_texts: bool = True,
) -> DataFrame:
    """Return exactly one row of ``docs`` per distinct text, with all its columns. See ``find_exact_duplicates``."""
    return select_rows_by_key(
        docs, _group_duplicates(docs, keep, fan_in, compare_texts).filter("kept")
    )


def _group_duplicates(
    docs: DataFrame, keep: KeepPolicy, fan_in: int, compare_texts: bool
) -> DataFrame:
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")

    def apply_keep_order(ids: Column) -> Column:
        """Map ids to ranks so that the id to keep has the smallest rank. The mapping is its own inverse."""
        return ids if keep == "smallest" else bitwise_not(ids)

    keyed_docs = docs.select(col("doc_id").cast("bigint"), *doc_key_columns(), "text")
    digests = materialize(keyed_docs.withColumns(_text_key()).drop("text"), "digests")
    rank = coalesce(apply_keep_order(col("doc_id")), lit(MAX_DOC_ID))
    n_nodes = choose_group_count(docs.sparkSession, digests.count(), ENTRIES_PER_NODE)
    groups = materialize_and_release_shuffles(
        _find_duplicate_entries(
            digests.select(*TEXT_KEY, rank.alias("rank")), n_nodes, fan_in
        ),
        "copies",
    )
    if compare_texts and _count_collisions(docs, groups):
        raise RuntimeError("different texts have the same digest, length and checksum")

    keep_id = coalesce(apply_keep_order(nullif("rank", lit(MAX_DOC_ID))), "doc_id")
    with_group_size = lookup(digests, groups, TEXT_KEY, "left").withColumn(
        "group_size", coalesce("copies", lit(1))
    )
    return with_group_size.withColumns(
        {"keep_id": keep_id, "kept": keep_id.eqNullSafe(col("doc_id"))}
    )


def _text_key() -> dict[str, Column]:
    text = text_or_empty()
    return dict(
        zip(
            TEXT_KEY,
            [
                unhex(sha2(text, 256)),
                octet_length(text).cast("bigint"),
                text_checksum(),
            ],
        )
    )


def _count_collisions(docs: DataFrame, groups: DataFrame) -> int:
    """How many of the stored ``groups`` hold different texts.

    Texts in no group are filtered out at the scan, and each task folds its equal texts before they are shuffled.
    """
    candidates = (
        docs.select(text_or_empty().alias("text"))
        .withColumns(_text_key())
        .filter(bloom_might_contain(groups))
    )
    distinct_texts = candidates.select("text").distinct().withColumns(_text_key())
    return distinct_texts.groupBy(*TEXT_KEY).count().filter("count > 1").count()


def _find_duplicate_entries(entries: DataFrame, n_nodes: int, fan_in: int) -> DataFrame:
    """Run the tree merge and return the root entries that have more than one copy."""
    n_slices = min(fan_in, n_nodes)
    level_runs = entries.mapInArrow(
        partial(_build_initial_runs, n_nodes, n_slices), RUN_FIELDS
    )
    while n_nodes > fan_in:
        n_nodes = math.ceil(n_nodes / fan_in)
        n_slices *= min(fan_in, n_nodes)
        level_runs = _merge_round(level_runs, fan_in, n_slices)
    return level_runs.groupBy("slice").applyInArrow(_merge_root, ENTRY_FIELDS)


def _build_initial_runs(
    n_nodes: int, n_slices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch_index, batch in enumerate(batches):
        entries = np.ones(len(batch), ENTRY)
        entries["digest"] = np.frombuffer(
            b"".join(batch["digest"].to_pylist()), ENTRY["digest"]
        )
        for name in ("n_bytes", "checksum", "rank"):
            entries[name] = batch[name].to_numpy()
        node = (
            (TaskContext.get().partitionId() * int(GOLDEN_GAMMA) >> 32) + batch_index
        ) % n_nodes
        yield from _partition_run(
            merge_runs([entries.tobytes()]), node, n_slices
        ).to_batches()


def _merge_round(level_runs: DataFrame, fan_in: int, n_slices: int) -> DataFrame:
    def merge(group: pa.Table) -> pa.Table:
        return _partition_run(
            merge_runs(group["run"].to_pylist()), group["node"][0].as_py(), n_slices
        )

    parents = level_runs.withColumn("node", floor(col("node") / fan_in))
    return parents.groupBy("node", "slice").applyInArrow(merge, RUN_FIELDS)


def _merge_root(group: pa.Table) -> pa.Table:
    run = merge_runs(group["run"].to_pylist())
    duplicates = run[run["copies"] > 1]
    numeric_columns = {name: duplicates[name].copy() for name in ENTRY.names[1:]}
    return pa.table(
        {
            "digest": pa.array(duplicates["digest"].tolist(), pa.binary()),
            **numeric_columns,
        }
    )


def merge_runs(sorted_runs: Iterable[bytes]) -> np.ndarray:
    """Merge into one sorted run with one entry per text. Entries combine only if digest, length and checksum match."""
    entries = np.frombuffer(b"".join(sorted_runs), ENTRY)
    # NumPy's stable sort is a natural merge sort, so it detects the sorted runs and merges them.
    entries = entries.take(np.argsort(entries.view(KEY_BYTES)["key"], kind="stable"))
    group_starts, _ = runs(entries.view(KEY_BYTES)["key"])
    merged = entries.take(group_starts)
    merged["rank"] = np.minimum.reduceat(entries["rank"], group_starts)
    merged["copies"] = np.add.reduceat(entries["copies"], group_starts)
    return merged


def _partition_run(run: np.ndarray, node: int, n_slices: int) -> pa.Table:
    """Range-partition a sorted run into ``n_slices`` equal digest ranges."""
    digest_prefixes = np.ndarray(len(run), ">u4", run, strides=(ENTRY.itemsize,))
    slice_ids = digest_prefixes.astype(np.int64) * n_slices >> 32
    first, last = runs(slice_ids)
    chunks = byte_slices(run, first, last + 1)
    return pa.table(
        {"node": np.full(len(first), node), "slice": slice_ids[first], "run": chunks}
    )
