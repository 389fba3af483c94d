"""Remove byte substrings that occur in an earlier document, using bucket-pointer refinement of a suffix array.

Suffixes that share their first ``length`` bytes form one bucket of the suffix array, and only those from the bucket's
earliest document are kept. A suffix array of the whole corpus would be many times the corpus size, so it is built in
independent partitions. A suffix is partitioned by its *anchor* (minimizer), the q-gram with the smallest hash within
its first ``length`` bytes, so a bucket is never split across partitions.

1. Count anchors across the corpus. A suffix with a unique anchor is alone in its bucket and needs no further work.
2. Shuffle the rest to their partitions. Adjacent suffixes usually share an anchor and are sent as one short *segment*.
3. In each partition, sort suffixes into buckets by their first eight bytes, then refine using buckets at later offsets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, octet_length, when

from clickloom.llm.arrays import (
    GOLDEN_GAMMA,
    byte_slices,
    mix64,
    sliding_uint64,
    sizes_to_offsets,
    runs,
    expand_counts,
)
from clickloom.llm.documents import MAX_DOC_ID, choose_group_count
from clickloom.llm.passages import (
    BLOCK_BYTES,
    SPAN_FIELDS,
    ReplyHandler,
    LookupRequest,
    KeyAggregator,
    distributed_lookup,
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

FIRST_DEPTH = 8
SUFFIXES_PER_PART = 2 << 20
# Sorting a suffix takes several times as much memory as shuffling it.
PARTS_PER_BLOCK = 8
# Long texts are processed and emitted in chunks of this many suffixes.
STRETCH = 1 << 14


def remove_repeated_bytes(
    docs: DataFrame, length: int = 50, crowd: int = 10_000
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs in a document with a smaller id.

    Texts are compared as UTF-8, substrings never cross document boundaries, and they are matched against the original
    input. Repeats within one document, or between rows with the same id, are kept. A null text is treated as empty and
    a null id sorts last. ``crowd`` is the hot-key threshold: an anchor that occurs at least that many times is spread
    over all partitions to avoid skew. It affects only load balancing.

    Returns one row per input row: doc_id, kept (binary, since a span can split a multi-byte character), n_bytes,
    n_removed, and spans, the removed ranges as 0-based, end-exclusive byte positions.
    """
    deduped_df = remove_spans(
        docs, repeated_byte_spans(docs, length, crowd), bytes, b"".join
    )
    return deduped_df.withColumnRenamed("n_units", "n_bytes")


def repeated_byte_spans(docs: DataFrame, length: int, crowd: int) -> DataFrame:
    """Return the byte ranges covered by substrings of earlier documents, identified by document key."""
    if length < FIRST_DEPTH or crowd < 2:
        raise ValueError(f"length must be at least {FIRST_DEPTH}, and crowd at least 2")
    spark = docs.sparkSession
    search = _SubstringSearch(length, crowd)
    text_size = octet_length("text")
    passages_df, n_bytes = docs_to_passages(docs.filter(text_size >= length))
    n_blocks = choose_group_count(spark, n_bytes, BLOCK_BYTES)
    schema = f"{SPAN_FIELDS}, text binary, crowded boolean"
    counted_df = count_hashes(
        passages_df,
        search.find_anchors,
        schema,
        n_blocks=n_blocks,
        key_bytes=4,
        up_to=crowd,
    )
    candidates_df = materialize_and_release_shuffles(
        counted_df.drop("end"), "shared-anchors"
    )

    suffixes_per_segment = when(col("crowded"), 1).otherwise((search.reach + 1) / 2)
    n_partitions = choose_group_count(
        spark,
        search.width * total(candidates_df, ceil(text_size / suffixes_per_segment)),
        SUFFIXES_PER_PART,
    )
    aggregator = KeyAggregator(
        search.width + 1,
        np.dtype(np.int64),
        _min_doc_per_group,
        search.reply_type,
        search.mark_segments,
    )
    n_blocks = choose_group_count(spark, n_partitions, PARTS_PER_BLOCK)
    spans_df = distributed_lookup(
        candidates_df,
        search.state_segments,
        aggregator,
        SPAN_FIELDS,
        n_blocks=n_blocks,
        n_owners=n_partitions,
    )
    spans_df = materialize_and_release_shuffles(spans_df, "repeated-bytes")
    drop_materialized(candidates_df)
    return spans_df


def bucket_pointers(
    data: np.ndarray, suffix_lengths: np.ndarray, length: int
) -> np.ndarray:
    """Sort suffixes by their first ``length`` bytes and return a pointer from each to the first slot of its bucket.

    ``suffix_lengths`` gives each suffix's length in bytes. Only those of at least ``length`` get a final pointer.
    Each pass sorts the unresolved buckets by the pointers at a later offset, which the previous pass has refined.
    """
    pointers = np.zeros(len(data), np.int32)
    suffixes = np.flatnonzero(suffix_lengths >= FIRST_DEPTH)
    slots = np.arange(len(suffixes), dtype=np.int32)
    keys = sliding_uint64(data)[suffixes].byteswap()
    depth = FIRST_DEPTH
    while len(suffixes):
        order = np.argsort(keys)
        suffixes = suffixes[order]
        first, last = runs(keys[order])
        bucket_sizes = last - first + 1
        pointers[suffixes] = np.repeat(slots[first], bucket_sizes)
        if depth == length:
            break
        offset = min(depth, length - depth)
        depth += offset
        unresolved = np.flatnonzero(
            np.repeat(bucket_sizes > 1, bucket_sizes)
            & (suffix_lengths[suffixes] >= depth)
        )
        suffixes = suffixes[unresolved]
        slots = slots[unresolved]
        keys = pointers[suffixes].astype(np.int64) << 32 | pointers[suffixes + offset]
    return pointers


def _min_doc_per_group(groups: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Return the smallest document id in each group, indexed by group number."""
    min_doc_ids = np.full(groups.max(initial=-1) + 1, MAX_DOC_ID)
    np.minimum.at(min_doc_ids, groups, docs)
    return min_doc_ids


def _hash_ngrams(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    words = sliding_uint64(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, size - 8, 8), size - 8):
        hashes = mix64(hashes ^ words[starts + offset])
    return hashes


def _concat_passages(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's passages as one concatenated byte array, along with their offsets."""
    texts = block["text"].to_pylist()
    return np.frombuffer(b"".join(texts), np.uint8), sizes_to_offsets(map(len, texts))


@dataclass(frozen=True)
class _SubstringSearch:
    """Per-block and per-partition steps of the search for repeated substrings of ``length`` bytes."""

    length: int
    crowd: int

    @property
    def gram(self) -> int:
        """Anchor size in bytes: about half of ``length``, which keeps both anchors and chance matches rare."""
        return max(1, self.length // 16) * 8

    @property
    def reach(self) -> int:
        """Maximum number of adjacent suffixes that can share an anchor."""
        return self.length - self.gram + 1

    @property
    def width(self) -> int:
        """Maximum segment size in bytes."""
        return self.reach + self.length - 1

    @property
    def reply_type(self) -> np.dtype:
        """Reply dtype: a segment's earliest document, and a bitmap of its substrings seen in an even earlier one."""
        return np.dtype(
            [("doc", np.int64), ("seen", np.uint8, ((self.reach + 7) // 8,))]
        )

    def anchors(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each suffix's anchor position (leftmost on ties), or -1 if the suffix is shorter than ``length``."""
        positions = np.empty(len(data), np.int32)
        for start in range(0, len(data) - self.length + 1, STRETCH):
            chunk = data[start : start + STRETCH + self.length - 1]
            word_hashes = mix64(sliding_uint64(chunk).copy())
            n_grams = len(chunk) - self.gram + 1
            ranks = word_hashes[:n_grams]
            for offset in range(8, self.gram, 8):
                ranks = ranks * GOLDEN_GAMMA + word_hashes[offset : offset + n_grams]
            ranks = ranks << 32 | np.arange(start, start + n_grams, dtype=np.uint64)
            window_size = 1
            while window_size < self.reach:
                step = min(window_size, self.reach - window_size)
                ranks = np.minimum(ranks[:-step], ranks[step:])
                window_size = window_size + step
            positions[start : start + len(ranks)] = ranks.astype(np.int32)
        passage_idx, offset_from_end = expand_counts(
            np.diff(offsets).clip(max=self.length - 1)
        )
        positions[offsets[passage_idx + 1] - 1 - offset_from_end] = -1
        return positions

    def segments(
        self, anchors: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage index, first suffix and last suffix of each run of suffixes that share an anchor."""
        first, last = runs(anchors)
        has_anchor = anchors[first] >= 0
        return (
            np.searchsorted(offsets, first[has_anchor], "right") - 1,
            first[has_anchor],
            last[has_anchor],
        )

    def find_anchors(self, block: pa.Table) -> tuple[np.ndarray, ReplyHandler]:
        """Return a block's anchor hashes and a handler that turns their counts into candidate duplicate passages."""
        data, offsets = _concat_passages(block)
        anchors = self.anchors(data, offsets)
        passage_idx, first, last = self.segments(anchors, offsets)

        def build_candidates(counts: np.ndarray) -> pa.Table:
            is_shared = counts > 1
            is_hot = counts >= self.crowd
            base = offsets[passage_idx]
            head, tail = runs(passage_idx, is_shared, is_hot, (first - base) // STRETCH)
            head, tail = head[is_shared[head]], tail[is_shared[head]]
            starts = first[head]
            ends = last[tail] + self.length
            extra_cols = {
                "text": byte_slices(data, starts, ends),
                "crowded": is_hot[head],
            }
            return to_document_spans(
                block,
                passage_idx[head],
                starts - base[head],
                ends - base[head],
                **extra_cols,
            )

        return _hash_ngrams(data, anchors[first], self.gram)[:, None], build_candidates

    def state_segments(self, block: pa.Table) -> LookupRequest:
        """Build the lookup request for a block's segments, each terminated by a 1 byte and zero-padded.

        The request's handler converts the replies into the spans to remove.
        """
        data, offsets = _concat_passages(block)
        anchors = self.anchors(data, offsets)
        is_hot = block["crowded"].to_numpy()
        # A hot anchor would overload one partition, so route each of its suffixes by the hash of its full substring.
        hot_suffixes = np.flatnonzero(
            np.repeat(is_hot, np.diff(offsets)) & (anchors >= 0)
        )
        anchors[hot_suffixes] = hot_suffixes
        passage_idx, first, last = self.segments(anchors, offsets)
        partition_keys = _hash_ngrams(data, anchors[first], self.gram)
        partition_keys[is_hot[passage_idx]] = _hash_ngrams(
            data, hot_suffixes, self.length
        )

        sizes = last - first + self.length
        doc_ids = block["doc"].to_numpy()[passage_idx]
        padded_segments = sliding_window_view(
            np.pad(data, (0, self.width)), self.width + 1
        )[first]
        padded_segments *= np.tri(self.width + 1, k=-1, dtype=np.uint8)[sizes]
        padded_segments[np.arange(len(sizes)), sizes] = 1

        def build_spans(replies: np.ndarray) -> pa.Table:
            seen = np.unpackbits(replies["seen"], axis=1, count=self.reach).view(bool)
            seen[replies["doc"] < doc_ids] = True
            segment_idx, suffix_idx = expand_counts(last - first + 1)
            dup_idx = np.flatnonzero(seen[segment_idx, suffix_idx])
            dup_passages = passage_idx[segment_idx[dup_idx]]
            positions = (first - offsets[passage_idx])[
                segment_idx[dup_idx]
            ] + suffix_idx[dup_idx]
            head, tail = runs(dup_passages, positions - np.arange(len(positions)))
            return to_document_spans(
                block,
                dup_passages[head],
                positions[head],
                positions[tail] + self.length,
            )

        return LookupRequest(
            padded_segments, doc_ids, partition_keys.astype(np.uint32), build_spans
        )

    def mark_segments(self, segments: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Build one partition of the suffix array and flag the suffixes whose bucket contains an earlier document."""
        sizes = self.width - np.argmax(segments[:, ::-1] > 0, axis=1)
        suffix_lengths = sizes.astype(np.int32)[:, None] - np.arange(
            self.width + 1, dtype=np.int32
        )
        pointers = bucket_pointers(
            segments.ravel(), suffix_lengths.ravel(), self.length
        ).reshape(suffix_lengths.shape)

        segment_idx, suffix_idx = expand_counts(sizes - self.length + 1)
        buckets = pointers[segment_idx, suffix_idx]
        seen = np.zeros((len(segments), self.reach), bool)
        seen[segment_idx, suffix_idx] = (
            _min_doc_per_group(buckets, docs[segment_idx])[buckets] < docs[segment_idx]
        )
        replies = np.empty(len(segments), self.reply_type)
        replies["doc"], replies["seen"] = docs, np.packbits(seen, axis=1)
        return replies
