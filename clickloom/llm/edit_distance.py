"""Verify groups of similar fingerprints using the exact edit distance of their full texts."""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    when,
)

from clickloom.llm.documents import (
    DOC_KEY,
    MAX_DOC_ID,
    doc_key_columns,
    bloom_might_contain,
    text_bytes,
)
from clickloom.operators.joins import lookup
from clickloom.operators.ranking import top_n_per_group
from clickloom.session import ensure_min_parallelism
from clickloom.sources.workspace import materialize_and_release_shuffles, tidy_workspace

# Terminators for the two texts. They are outside the Unicode range, so they never match anything.
SENTINELS = (0x110000, 0x110001)
CELLS_PER_STEP = 1 << 16
# Up to this length, Myers's column-wise algorithm is faster than Ukkonen's diagonal one. Both are exact.
MAX_MYERS_LENGTH = 1 << 14
# The greedy alignment searches for substrings of length PIECE, up to REACH characters past their expected position.
PIECE, REACH = 12, 100


def verify_groups(
    groups: DataFrame, docs: DataFrame, max_edit_share: float = 0.2
) -> DataFrame:
    """Add or replace the ``verified`` column in a table of doc_id, checksum and component_id.

    A row is verified if the Levenshtein distance between its text and that of its group's representative document is
    at most ``max_edit_share`` of the longer text's length in code points. Fingerprints only sample a text, and
    transitive matches can drift, so only verified rows are safe to drop in favour of the representative.

    Each distinct text in a group is compared once, and only those texts are fetched from ``docs``. A null text is
    treated as empty. For a duplicated id, the text with the smaller checksum is used. A group with no id gets null.
    """
    if not 0 <= max_edit_share <= 1:
        raise ValueError("max_edit_share must be 0 to 1")
    version_key = ["component_id", "checksum"]
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID))
    with tidy_workspace(docs.sparkSession) as retain:
        non_null_groups = groups.filter("component_id IS NOT NULL")
        versions = materialize_and_release_shuffles(
            non_null_groups.groupBy(*version_key).agg(F.min(doc_id).alias("doc")),
            "versions",
        )
        representative_checksum = min_by("checksum", struct(*DOC_KEY)).alias("first")
        multi_version_groups = (
            versions.groupBy("component_id")
            .agg(representative_checksum, count("*").alias("size"))
            .filter("size > 1")
        )
        versions_to_fetch = materialize_and_release_shuffles(
            lookup(versions, multi_version_groups.drop("size"), ["component_id"]),
            "wanted-versions",
        )
        candidates = docs.select(*doc_key_columns(), text_bytes().alias("text")).filter(
            bloom_might_contain(versions_to_fetch)
        )
        deduplicated = top_n_per_group(candidates, DOC_KEY, ["text"], 1)
        texts = materialize_and_release_shuffles(
            deduplicated.join(versions_to_fetch, DOC_KEY).select(
                *version_key, "first", "text"
            ),
            "version-texts",
        )
        representatives = texts.filter("checksum = first").select(
            "component_id", col("text").alias("original")
        )
        pairs = lookup(
            ensure_min_parallelism(texts.filter("checksum != first")),
            representatives,
            ["component_id"],
        )
        comparisons = pairs.select(
            *version_key,
            is_near_duplicate(col("text"), col("original"), max_edit_share).alias(
                "close"
            ),
        )
        results = retain(materialize_and_release_shuffles(comparisons, "verdicts"))
    joined = lookup(
        groups.select(*version_key, struct("*").alias("row")),
        results.filter("NOT close"),
        version_key,
        "left",
    )
    verified = when(col("component_id").isNotNull(), col("close").isNull())
    return joined.select(
        col("row").withField("verified", verified).alias("row")
    ).select("row.*")


def is_near_duplicate(first: Column, second: Column, max_edit_share: float) -> Column:
    @arrow_udf("boolean")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = (
            [text.as_py().decode(errors="replace") for text in pair]
            for pair in zip(left, right)
        )
        return pa.array(
            (
                within_edit_distance(*pair, int(max_edit_share * max(map(len, pair))))
                for pair in pairs
            ),
            pa.bool_(),
        )

    return compare(first, second)


def within_edit_distance(first: str, second: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between two texts, in code points, is at most ``limit``."""
    if _edit_distance_upper_bound(first, second) <= limit:
        return True
    prefix_length = _common_prefix_length(_code_points(first), _code_points(second))
    first, second = first[prefix_length:], second[prefix_length:]
    suffix_length = _common_prefix_length(
        _code_points(first)[::-1], _code_points(second)[::-1]
    )
    shorter, longer = sorted(
        (text[: len(text) - suffix_length] for text in (first, second)), key=len
    )
    return (
        _within_distance_myers
        if len(longer) <= MAX_MYERS_LENGTH
        else _within_distance_ukkonen
    )(shorter, longer, limit)


def _edit_distance_upper_bound(first: str, second: str) -> int:
    """Return the cost of a fast greedy alignment. It is never below the edit distance, so it can accept a pair early."""
    first_pos = second_pos = edits = 0
    for offset in range(0, len(first) - PIECE + 1, PIECE):
        match_pos = second.find(
            first[offset : offset + PIECE],
            second_pos,
            second_pos + offset - first_pos + REACH,
        )
        if match_pos < 0:
            continue
        if offset > first_pos or match_pos > second_pos:
            gaps = [first[first_pos:offset], second[second_pos:match_pos]]
            prefix_length = len(commonprefix(gaps))
            edits += (
                max(map(len, gaps))
                - prefix_length
                - len(commonprefix([gap[prefix_length:][::-1] for gap in gaps]))
            )
        first_pos = offset + PIECE
        second_pos = match_pos + PIECE
    return edits + max(len(first) - first_pos, len(second) - second_pos)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    return int(np.append(left[: len(right)] != right[: len(left)], True).argmax())


def _within_distance_myers(shorter: str, longer: str, limit: int) -> bool:
    """Check the distance with Myers's bit-parallel algorithm (1999), which stores a DP column as +1/-1 delta bit vectors.

    The diagonal ending in the last cell never decreases and grows by at most one per column, which often allows an
    early exit.
    """
    code_points = _code_points(longer)
    full_mask = (1 << len(longer)) - 1
    packed_masks = {
        char: np.packbits(code_points == ord(char), bitorder="little")
        for char in set(shorter)
    }
    match_masks = {
        char: int.from_bytes(bits.tobytes(), "little")
        for char, bits in packed_masks.items()
    }
    vertical_pos = full_mask
    vertical_neg = 0
    offset = 0
    edits = len(longer) - len(shorter)
    while edits <= limit < edits + len(shorter) - offset:
        for char in (chunk := shorter[offset : offset + max(limit - edits, 16)]):
            matches = match_masks[char]
            diagonal_zero = (
                ((matches & vertical_pos) + vertical_pos ^ vertical_pos)
                | matches
                | vertical_neg
            )
            horizontal_pos = (
                vertical_neg | (diagonal_zero | vertical_pos) ^ full_mask
            ) << 1 | 1
            vertical_pos = (diagonal_zero & vertical_pos) << 1 | (
                diagonal_zero | horizontal_pos
            ) ^ full_mask
            vertical_neg = diagonal_zero & horizontal_pos
        vertical_pos = vertical_pos & full_mask
        vertical_neg = vertical_neg & full_mask
        offset = offset + len(chunk)
        prefix_mask = full_mask >> len(shorter) - offset
        edits = (
            offset
            + (vertical_pos & prefix_mask).bit_count()
            - (vertical_neg & prefix_mask).bit_count()
        )
    return edits <= limit


def _within_distance_ukkonen(first: str, second: str, limit: int) -> bool:
    """Check the distance with Ukkonen's algorithm (1985), which tracks the furthest row per diagonal and edit count.

    Uses linear memory. On prose it takes O(n + d^2) time for length n and d edits, and it exits as soon as the
    remaining edit budget is enough to replace the rest of the text.
    """
    first_codes, second_codes = (
        np.append(_code_points(text), np.int32(sentinel))
        for text, sentinel in zip((first, second), SENTINELS)
    )
    rows = np.zeros(1, int)
    diagonals = np.zeros(1, int)
    padding = np.full(2, -1)
    for remaining_edits in range(limit, -1, -1):
        max_rows = np.minimum(len(first), len(second) - diagonals)
        is_feasible = (max_rows >= np.maximum(-diagonals, 0)) & (
            np.abs(len(second) - len(first) - diagonals) <= remaining_edits
        )
        rows = np.minimum(rows, max_rows)[is_feasible]
        diagonals = diagonals[is_feasible]
        if not len(rows):
            break
        _extend_diagonals(first_codes, second_codes, rows, diagonals)
        if (
            np.maximum(len(first), len(second) - diagonals) - rows
        ).min() <= remaining_edits:
            return True
        padded_rows = np.concatenate([padding, rows, padding])
        rows = np.maximum(
            np.maximum(padded_rows[1:-1], padded_rows[2:]) + 1, padded_rows[:-2]
        )
        diagonals = np.arange(diagonals[0] - 1, diagonals[-1] + 2)
    return False


def _extend_diagonals(
    first_codes: np.ndarray,
    second_codes: np.ndarray,
    rows: np.ndarray,
    diagonals: np.ndarray,
) -> None:
    """Advance ``rows`` in place along their diagonals while the texts match, using exponentially growing strides."""
    active = np.flatnonzero(first_codes[rows] == second_codes[rows + diagonals])
    stride = 1
    while len(active):
        stride = max(1, min(8 * stride, CELLS_PER_STEP // len(active)))
        positions = rows[active, None] + np.arange(stride)
        matches = first_codes.take(positions, mode="clip") == second_codes.take(
            positions + diagonals[active, None], mode="clip"
        )
        all_match = matches.all(axis=1)
        rows[active] += np.where(all_match, stride, matches.argmin(axis=1))
        active = active[all_match]
