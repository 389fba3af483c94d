"""Tokenize text with a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from clickloom.llm.arrays import sizes_to_offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# The vocabulary's pre-tokenization pattern, applied before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The encoder is slow or overflows its stack on very long runs of similar characters, so long texts are encoded in
# segments. Segments end where SPLIT_PATTERN always splits: after letters, after digits, or before whitespace.
MAX_SEGMENT_LENGTH = 50_000
SAFE_SPLIT_PATTERN = r"(?:(?<=\p{L})(?!\p{L})|(?<=\p{N})(?!\p{N})|(?<=\S)(?=\s)|\Z)"
# Indexed by UTF-8 lead byte: true if the character is guaranteed not to be whitespace.
IS_VISIBLE_BYTE = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)

Ranks = dict[bytes, int]


def read_ranks(path: str | None = None) -> Ranks:
    """Load token ids from a local ``.tiktoken`` file, defaulting to ``DEFAULT_VOCABULARY`` in ``TOKENIZER_DIR``."""
    if not (path or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"give the path of a vocabulary, or set TOKENIZER_DIR to a folder with {DEFAULT_VOCABULARY}"
        )
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


def token_id_dtype(ranks: Ranks) -> np.dtype:
    """Return the storage dtype for token ids: little-endian uint16 if the vocabulary fits, otherwise uint32."""
    return np.dtype("<u2" if max(ranks.values()) < 2**16 else "<u4")


def build_encoding(ranks: Ranks) -> tiktoken.Encoding:
    """Build an encoding without special tokens, so that special-token strings are encoded as ordinary text."""
    return tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Encode a text of any length, returning the same token ids as ``encode_ordinary``."""
    if len(text) <= MAX_SEGMENT_LENGTH:
        return encoding.encode_to_numpy(text)
    id_arrays = []
    for segment in regex.findall(
        rf"(?s).{{1,{MAX_SEGMENT_LENGTH}}}{SAFE_SPLIT_PATTERN}|.+?{SAFE_SPLIT_PATTERN}",
        text,
    ):
        if len(segment) <= MAX_SEGMENT_LENGTH:
            id_arrays.append(encoding.encode_to_numpy(segment))
        else:
            pieces = regex.findall(SPLIT_PATTERN, segment)
            id_arrays += [
                np.fromiter(_byte_pair_merge(encoding, piece.encode()), np.uint32)
                for piece in pieces
            ]
    return np.concatenate(id_arrays)


def _byte_pair_merge(encoding: tiktoken.Encoding, piece: bytes) -> Iterator[int]:
    """Yield the token ids of one very long piece in O(n log n), merging the lowest-rank pair first (leftmost wins)."""

    @cache
    def get_rank(token: bytes) -> int | None:
        try:
            return encoding.encode_single_token(token)
        except KeyError:
            return None

    def push_candidate(start: int) -> None:
        if (
            start >= 0
            and ends[start] < size
            and (rank := get_rank(piece[start : ends[ends[start]]])) is not None
        ):
            heapq.heappush(merge_heap, (rank, start, ends[ends[start]]))

    # Linked list of parts, indexed by start byte: each part's end (``size`` once merged away) and the previous start.
    size, merge_heap = len(piece), []
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    for start in range(size):
        push_candidate(start)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        if (middle := ends[start]) < size and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, size, start
            push_candidate(prev_starts[start])
            push_candidate(start)
    start = 0
    while start < size:
        yield get_rank(piece[start : ends[start]])
        start = ends[start]


def encode_batch(
    encoding: tiktoken.Encoding, texts: Sequence[bytes], dtype: np.dtype
) -> pa.LargeListArray:
    """Encode a batch of valid UTF-8 texts as ``encode`` would, tokenizing each distinct word only once.

    Words are split before each space that is followed by a visible character; no token spans such a boundary.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = sizes_to_offsets(map(len, texts))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & IS_VISIBLE_BYTE[data[1:]]
    is_boundary[offsets - 1], is_boundary[offsets] = False, True
    bounds = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )
    dict_array = words.dictionary_encode()
    word_offsets = np.searchsorted(bounds, offsets)

    # Concatenate and encode the distinct words. Only a text's first word may lack a leading space, so it starts a chunk.
    unique_words = dict_array.dictionary.to_pylist()
    splits = np.unique(
        dict_array.indices.to_numpy()[word_offsets[word_offsets < len(words)]]
    ).tolist()
    chunks = (
        b"".join(unique_words[start:stop]).decode()
        for start, stop in pairwise([0, *splits, len(unique_words)])
    )
    token_ids = np.concatenate([encode(encoding, chunk) for chunk in chunks])
    unique_ids, inverse = np.unique(token_ids, return_inverse=True)
    token_ends = np.cumsum(
        np.array([*map(len, encoding.decode_tokens_bytes(unique_ids.tolist()))], int)[
            inverse
        ]
    )
    token_offsets = np.searchsorted(
        token_ends, sizes_to_offsets(map(len, unique_words)), "right"
    )
    ids_per_word = pa.LargeListArray.from_arrays(
        token_offsets, token_ids.astype(dtype)
    ).take(dict_array.indices)
    return pa.LargeListArray.from_arrays(
        ids_per_word.offsets.take(word_offsets), ids_per_word.values
    )
