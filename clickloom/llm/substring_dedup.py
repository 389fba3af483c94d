"""Remove word sequences that occur more than once, by doubling the window length at each level.

A window can repeat only if all shorter windows inside it do. The first level therefore counts every short window in
the corpus and keeps the passages made up of repeated ones. Each later level counts windows twice as long in those
candidate passages only, until the target length is reached or no candidates remain.
"""

from __future__ import annotations

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from clickloom.llm.arrays import (
    GOLDEN_GAMMA,
    byte_slices,
    mix64,
    sliding_uint64,
    sizes_to_offsets,
    runs,
    expand_counts,
)
from clickloom.llm.documents import choose_group_count
from clickloom.llm.passages import (
    BLOCK_BYTES,
    SPAN_FIELDS,
    ReplyHandler,
    count_hashes,
    remove_spans,
    to_document_spans,
    total,
    docs_to_passages,
)
from clickloom.sources.workspace import (
    drop_materialized,
    materialize_and_release_shuffles,
)


def remove_repeated_words(
    docs: DataFrame, window: int = 35, initial_length: int = 5
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs elsewhere in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, including
    those within one document or in duplicate rows, and windows are matched against the original input. A text shorter
    than a window keeps all its words, and a null text has none. ``initial_length``, the window length at which
    doubling starts, affects only performance.

    Returns one row per input row: doc_id, text (the remaining words joined by a single space), n_words, n_removed, and
    spans, the removed ranges as 0-based, end-exclusive word positions.
    """
    spans_df = repeated_word_spans(docs, window, initial_length)
    deduped_df = remove_spans(
        docs,
        spans_df,
        bytes.split,
        lambda segments: b" ".join(chain.from_iterable(segments)),
    )
    text = col("kept").cast("string")
    return deduped_df.select(
        "doc_id",
        text.alias("text"),
        col("n_units").alias("n_words"),
        "n_removed",
        "spans",
    )


def repeated_word_spans(docs: DataFrame, window: int, initial_length: int) -> DataFrame:
    """Return the word ranges covered by consecutive repeated windows, identified by document key."""
    if min(window, initial_length) < 1:
        raise ValueError("a window has at least one word")
    length = min(initial_length, window)
    passages_df = _find_repeated_passages(*docs_to_passages(docs), length, window)
    while length < window and (n_bytes := total(passages_df, octet_length("text"))):
        length = min(2 * length, window)
        candidates_df = passages_df
        passages_df = _find_repeated_passages(candidates_df, n_bytes, length, window)
        drop_materialized(candidates_df)
    return passages_df.drop("text")


def _find_repeated_passages(
    passages: DataFrame, n_bytes: int, length: int, window: int
) -> DataFrame:
    """Run one level: find the spans of at least ``window`` words in which every window of ``length`` words repeats.

    Early levels use short keys, since a hash collision only adds an extra candidate. The last level uses 128-bit keys.
    """
    lanes, key_bytes = (2, 16) if length == window else (1, 4)
    find_windows = partial(_find_windows, length=length, shortest=window, lanes=lanes)
    n_blocks = choose_group_count(passages.sparkSession, n_bytes, BLOCK_BYTES)
    spans_df = count_hashes(
        passages,
        find_windows,
        f"{SPAN_FIELDS}, text binary",
        n_blocks=n_blocks,
        key_bytes=key_bytes,
        up_to=2,
    )
    return materialize_and_release_shuffles(
        spans_df.drop("text") if length == window else spans_df, f"repeats-of-{length}"
    )


def _find_windows(
    block: pa.Table, length: int, shortest: int, lanes: int
) -> tuple[np.ndarray, ReplyHandler]:
    texts = block["text"].to_pylist()
    data = np.frombuffer(b" ".join(texts), np.uint8)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    word_offsets = np.searchsorted(
        starts, sizes_to_offsets(len(text) + 1 for text in texts)
    )
    passage_idx, positions = expand_counts(
        (np.diff(word_offsets) - length + 1).clip(min=0)
    )
    word_idx = word_offsets[passage_idx] + positions

    def build_spans(counts: np.ndarray) -> pa.Table:
        first, last = runs(passage_idx, counts)
        is_long_repeat = (counts[first] > 1) & (last - first + length >= shortest)
        first = first[is_long_repeat]
        last = last[is_long_repeat]
        text = byte_slices(
            data, starts[word_idx[first]], ends[word_idx[last] + length - 1]
        )
        return to_document_spans(
            block,
            passage_idx[first],
            positions[first],
            positions[last] + length,
            text=text,
        )

    hashes = [
        _window_hashes(lane_hashes, length)[word_idx]
        for lane_hashes in _word_hashes(data, starts, ends, lanes)
    ]
    return np.stack(hashes, axis=1), build_spans


def _word_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lanes: int
) -> list[np.ndarray]:
    """Compute ``lanes`` independent 64-bit hashes of each word, reading it in 8-byte chunks."""
    n_chunks = (ends - starts + 7) // 8
    word_idx, chunk_idx = expand_counts(n_chunks)
    chunk_starts = starts[word_idx] + 8 * chunk_idx
    remaining = (ends[word_idx] - chunk_starts).astype(np.uint64)
    chunks = sliding_uint64(data)[chunk_starts] << 64 - 8 * remaining.clip(max=8)
    offsets = np.cumsum(n_chunks) - n_chunks
    return [
        np.add.reduceat(
            mix64(chunks ^ (remaining * lanes + lane) * GOLDEN_GAMMA), offsets
        )
        for lane in range(lanes)
    ]


def _window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` words by combining the hashes of its two halves."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        current_length = current_length + step
    return hashes
