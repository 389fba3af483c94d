"""Detect periodic runs (consecutive word-for-word repeats), such as those from a looping generator or a broken page.

Words are appended one at a time to a suffix automaton. Its suffix links form a tree, and the path from the last state
to the root holds all suffixes of the current prefix. Each state is labelled with the last end position of its strings,
so appending a word relabels that path. In a link-cut tree this is one access operation, and the preferred paths that it
splices together are exactly the segments that share a label. If the distance to a segment's previous end position is at
most the length of its longest string, the two occurrences are adjacent or overlap, so a square (tandem repeat) ends
here. Later words extend it for as long as the period holds.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, get, when

from clickloom.llm.arrays import split_batches
from clickloom.llm.documents import text_bytes
from clickloom.session import ensure_min_parallelism

BATCH_BYTES = 1 << 22
RUN_TYPE = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
FOUND_FIELDS = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, kept binary"

Run = tuple[int, int, int]


def collapse_periodic_runs(
    docs: DataFrame, min_length: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Find the periodic runs in each document and collapse each run to a single period.

    Words are split on ASCII whitespace and indexed from 0. A run is a maximal span with smallest ``period`` q whose
    ``length`` is at least ``min_length`` and at least ``min_repeats`` times q. Runs may nest and overlap, and are
    sorted by ``start``, then period. The strongest run has the highest ratio of length to period; ties go to the first.
    Every word that falls after the first period of any run is removed, and the rest are joined by a single space.

    A null or blank text yields no words, no runs, a null strongest run and an empty text. Each row is processed whole
    and independently, in memory linear in its word count, so duplicate rows and null ids need no special handling and
    no shuffle is required.

    Returns one row per input row: doc_id, n_words, ``runs``, ``strongest`` and the collapsed ``text``.
    """
    if min_repeats < 2:
        raise ValueError("a run holds its period at least twice")
    texts_df = ensure_min_parallelism(
        docs.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))
    )
    runs_df = texts_df.mapInArrow(
        partial(_collapse_batches, min_length, min_repeats), FOUND_FIELDS
    )
    derived_cols = [
        _strongest_run(col("runs")).alias("strongest"),
        col("kept").cast("string").alias("text"),
    ]
    return runs_df.select("doc_id", "n_words", "runs", *derived_cols)


def _strongest_run(runs: Column) -> Column:
    def pick_stronger(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_stronger)


def _collapse_batches(
    min_length: int, min_repeats: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", BATCH_BYTES):
        word_counts, runs_per_doc, collapsed = [], [], []
        for text in batch["text"].to_pylist():
            words = text.split()
            word_counts.append(len(words))
            runs_per_doc.append(find_runs(words, min_length, min_repeats))
            collapsed.append(b" ".join(_collapse_runs(words, runs_per_doc[-1])))
        runs = pa.array(runs_per_doc, pa.list_(RUN_TYPE))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": word_counts,
                "runs": runs,
                "kept": collapsed,
            }
        )


def _collapse_runs(words: list[bytes], runs: Sequence[Run]) -> list[bytes]:
    retained_words, cursor = [], 0
    for drop_start, drop_end in sorted(
        (start + period, start + length) for start, length, period in runs
    ):
        retained_words += words[cursor:drop_start]
        cursor = max(cursor, drop_end)
    return retained_words + words[cursor:]


def find_runs(
    words: Sequence[Hashable], min_length: int, min_repeats: int
) -> list[Run]:
    """Return ``(start, length, period)`` for every run, sorted by start and then period."""
    run_lengths = {}
    for end, period, length in periodic_suffixes(words):
        if length >= min_length and length >= min_repeats * period:
            run_lengths[end - length, period] = length
    return [
        (start, length, period)
        for (start, period), length in sorted(run_lengths.items())
    ]


def periodic_suffixes(words: Sequence[Hashable]) -> Iterator[tuple[int, int, int]]:
    """Yield ``(end, period, length)`` for every square that ends after ``end`` words.

    ``period`` is the square's smallest period, and ``length`` is how far back from ``end`` that period holds.

    State 0 is the automaton's root. Its empty string is never part of a square, so the link-cut tree uses 0 as its null
    sentinel. ``up`` holds a state's parent in its splay tree, or the path-parent pointer if the state is the splay
    root. The splay root stores ``last_end`` for its whole preferred path.
    """
    max_states = 2 * len(words) + 1
    transitions: list[dict[Hashable, int]] = [{}]
    link, max_len, up, left, right, last_end = [-1] * max_states, *(
        [0] * max_states for _ in range(5)
    )
    last_state = 0
    for end, word in enumerate(words, 1):
        state = last_state
        last_state = len(transitions)
        parent = 0
        transitions.append({})
        while (
            state >= 0
            and (target := transitions[state].setdefault(word, last_state))
            == last_state
        ):
            state = link[state]
        if state >= 0 and max_len[target] == max_len[state] + 1:
            parent = target
        elif state >= 0:
            parent = len(transitions)
            transitions.append(transitions[target].copy())
            max_len[parent], link[parent], link[target] = (
                max_len[state] + 1,
                link[target],
                parent,
            )
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = parent
                state = link[state]
            # The clone has the same last end position as the original, so insert it just above it on the same path.
            left[parent] = left[target]
            up[left[parent]], left[target], up[parent] = parent, parent, target
        max_len[last_state], link[last_state], up[last_state] = end, parent, parent

        splay_root = last_state
        while state := up[splay_root]:
            if left[up[state]] == state or right[up[state]] == state:
                last_end[state] = last_end[_splay(state, up, left, right)]
            last_end[right[state]] = last_end[state]
            right[state], splay_root = splay_root, state
            if (period := end - last_end[state]) <= max_len[state]:
                yield end, period, period + max_len[state]
        last_end[splay_root] = end


def _splay(state: int, up: list[int], left: list[int], right: list[int]) -> int:
    """Move a state to the root of its splay tree and return the previous root."""
    ancestor = state
    while left[parent := up[state]] == state or right[parent] == state:
        ancestor = up[parent]
        if left[ancestor] == parent or right[ancestor] == parent:
            is_zig_zig = (left[ancestor] == parent) == (left[parent] == state)
            _rotate(parent if is_zig_zig else state, up, left, right)
        else:
            ancestor = parent
        _rotate(state, up, left, right)
    return ancestor


def _rotate(state: int, up: list[int], left: list[int], right: list[int]) -> None:
    parent = up[state]
    grandparent = up[parent]
    if left[grandparent] == parent:
        left[grandparent] = state
    elif right[grandparent] == parent:
        right[grandparent] = state
    same_side, opposite_side = (left, right) if left[parent] == state else (right, left)
    same_side[parent] = inner_child = opposite_side[state]
    up[inner_child] = opposite_side[state] = parent
    up[parent], up[state] = state, grandparent
