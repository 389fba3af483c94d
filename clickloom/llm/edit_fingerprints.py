"""Document fingerprints from a randomised embedding of edit distance into Hamming distance.

Uses the CGK embedding of Chakraborty, Goldenberg and Koucky (2016). A random walk starts at a text's first character.
At each step it emits the current character, and a random bit that depends only on the step and that character decides
whether it advances. All texts share the random bits, so walks over identical substrings advance together and quickly
resynchronise after an insertion or deletion. A small edit distance therefore gives a small Hamming distance.

A fingerprint samples the whole walk at every 2^scale-th step. It is hex-encoded as the scale followed by about 64 to
128 symbols (fewer for a very short text). Near duplicates are found by LSH banding on symbols sampled from the
fingerprints, as in Zhang and Zhang's EmbedJoin (2017). ``edit_groups`` does this and verifies each candidate pair by
exact edit distance.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from clickloom.defaults import SEED
from clickloom.llm.arrays import GOLDEN_GAMMA, mix64
from clickloom.llm.collisions import BAND_FIELDS, Banding
from clickloom.llm.documents import text_checksum
from clickloom.session import ensure_min_parallelism
from clickloom.sources.workspace import materialize_and_release_shuffles

N_SAMPLES = 128
# End-of-text sentinel. A walk never advances past it.
END_SYMBOL = 255
PADDING = bytes([END_SYMBOL])
RANDOM_TABLE_BITS = 12
RANDOM_TABLE_STEPS = 1 << RANDOM_TABLE_BITS
# Below this many texts, a scalar loop is faster than the vectorized path.
MIN_VECTORIZED_TEXTS = 32
# Batch and chunk sizes that keep the working set within the CPU cache.
MOST_TOGETHER = 500
CELLS_PER_STRETCH = 1 << 17
SHORTEST_STRETCH = 32
MIN_LIKENESS, N_BANDS, BAND_SIZE = 0.8, 24, 10


def fingerprint(text: Column, seed: int = SEED) -> Column:
    """Compute the fingerprint of a full text. Identical texts get the same fingerprint, and null is treated as empty."""
    return _fingerprints([text], seed)[0]


def _fingerprints(texts: Sequence[Column], seed: int) -> Column:
    """Return an array with one fingerprint per column. Each distinct text is embedded only once per batch."""

    @arrow_udf("array<string>")
    def embed(*columns: pa.Array) -> pa.Array:
        text_to_index: dict[bytes, int] = {}
        contents = (text.as_py() or b"" for row in zip(*columns) for text in row)
        indices = pa.array(
            [text_to_index.setdefault(text, len(text_to_index)) for text in contents],
            pa.int32(),
        )
        fingerprints = pa.array(
            fingerprint_symbols(
                [to_symbols(text) for text in text_to_index], make_random_table(seed)
            ),
            pa.string(),
        )
        return pa.ListArray.from_arrays(
            np.arange(0, len(indices) + 1, len(columns)), fingerprints.take(indices)
        )

    return embed(*[text.cast("binary") for text in texts])


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of sampled steps at which two walks match, relative to the longer walk.

    Identical fingerprints score 1, unrelated prose below 0.2, and texts that share their first half about 0.55.
    """

    @arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        left_parsed = _parse_fingerprints(left)
        right_parsed = _parse_fingerprints(right)
        scales = np.maximum(_get_scales(left_parsed), _get_scales(right_parsed))
        return pa.array(
            _match_ratio(
                _samples_at(left_parsed, scales), _samples_at(right_parsed, scales)
            )
        )

    return compare(first, second)


def fingerprint_documents(
    docs: DataFrame,
    seed: int = SEED,
    versions: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return a materialized table with each row's doc_id, ``keep`` columns, text checksum and fingerprint.

    ``versions`` lists additional text columns to compare with ``text``, such as a revision. Each adds
    ``<name>_fingerprint`` and ``near_<name>``, its similarity to ``text``. A null text is treated as empty. Each row
    is processed in full and independently, so duplicate rows and null ids need no special handling.
    """
    text_columns = ["text", *versions]
    output_columns = ["fingerprint", *[f"{name}_fingerprint" for name in versions]]
    fingerprint_array = _fingerprints([col(name) for name in text_columns], seed)
    digests = [
        text_checksum().alias("checksum"),
        *[fingerprint_array[i].alias(name) for i, name in enumerate(output_columns)],
    ]
    fingerprints = materialize_and_release_shuffles(
        ensure_min_parallelism(docs.select("doc_id", *keep, *text_columns)).select(
            "doc_id", *keep, *digests
        ),
        "fingerprints",
    )
    similarities = {
        f"near_{name}": fingerprint_similarity(
            col("fingerprint"), col(f"{name}_fingerprint")
        )
        for name in versions
    }
    return fingerprints.withColumns(similarities)


def fingerprint_bands(nodes: DataFrame, seed: int = SEED) -> DataFrame:
    """Return one row per ``node`` and LSH ``bucket``, given a table of node and fingerprint.

    A pair with similarity ``MIN_LIKENESS`` shares a bucket about 90% of the time, and a pair at 0.9 almost always.
    """
    return nodes.select("node", "fingerprint").mapInArrow(
        make_fingerprint_banding(seed), BAND_FIELDS
    )


def make_fingerprint_banding(seed: int = SEED) -> Banding:
    """Return the banding function that ``fingerprint_bands`` runs within each task."""
    return partial(_band_entries, MIN_LIKENESS, N_BANDS, BAND_SIZE, seed)


def make_random_table(seed: int) -> np.ndarray:
    """Build the random bits, indexed by step and symbol, that decide if a walk advances. Longer walks wrap around."""
    bits = np.unpackbits(
        random_bytes(f"coins/{seed}", RANDOM_TABLE_STEPS * 256 // 8)
    ).reshape(RANDOM_TABLE_STEPS, 256)
    bits[:, END_SYMBOL] = 0
    return bits


def to_symbols(text: bytes) -> bytes:
    """Encode each character as one byte. ASCII is unchanged; other code points map to 128-254, below ``END_SYMBOL``."""
    if text.isascii():
        return text
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), "<u4"
    )
    symbols = code_points.astype(np.uint8)
    non_ascii = np.flatnonzero(code_points > 127)
    symbols[non_ascii] = 128 + code_points[non_ascii] % 127
    return symbols.tobytes()


def fingerprint_symbols(texts: Sequence[bytes], random_table: np.ndarray) -> list[str]:
    """Fingerprint the texts in batches of similar length. Scales assume about two steps per character."""
    scales = np.array(
        [(max(2 * len(text) - 1, 0) // N_SAMPLES).bit_length() for text in texts],
        np.uint16,
    )
    longest_first = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    fingerprints = [""] * len(texts)
    transitions = _build_transition_table(random_table)
    for start in range(0, len(texts), MOST_TOGETHER):
        batch_indices = longest_first[start : start + MOST_TOGETHER]
        for index, samples in zip(
            batch_indices,
            _sample_walks(
                [texts[index] for index in batch_indices],
                scales[batch_indices],
                transitions,
            ),
        ):
            fingerprints[index] = f"{scales[index]:02x}{samples.hex()}"
    return fingerprints


def _build_transition_table(random_table: np.ndarray) -> np.ndarray:
    """Map (symbol, arrival step) to the step at which a walk reaches the next character. ``END_SYMBOL`` takes no steps."""
    next_steps = np.arange(1, 2 * RANDOM_TABLE_STEPS + 1, dtype=np.uint16)
    advance_steps = np.where(np.tile(random_table.T, 2), next_steps, next_steps[-1])
    transitions = (
        np.minimum.accumulate(advance_steps[:, ::-1], axis=1)[:, ::-1][
            :, :RANDOM_TABLE_STEPS
        ]
        & RANDOM_TABLE_STEPS - 1
    )
    transitions[END_SYMBOL] = np.arange(RANDOM_TABLE_STEPS)
    return np.ascontiguousarray(transitions)


def _sample_walks(
    texts: Sequence[bytes], scales: np.ndarray, transitions: np.ndarray
) -> list[bytearray]:
    """Sample the walk of each text chunk by chunk, dropping finished texts. ``texts`` must be sorted longest first.

    Steps are counted modulo the random table's period, so a walk with a coarser scale is sampled once per period and
    then downsampled.
    """
    samples = [bytearray() for _ in texts]
    steps = np.zeros(len(texts), np.uint16)
    shifts, offset = np.minimum(scales, RANDOM_TABLE_BITS), 0
    while texts := [text for text in texts if len(text) > offset]:
        # Size the chunk so that three quarters of the texts fill it without padding.
        width = max(
            SHORTEST_STRETCH,
            min(
                CELLS_PER_STRETCH // len(texts),
                len(texts[3 * len(texts) // 4]) - offset,
            ),
        )
        chunk = b"".join(
            [text[offset : offset + width].ljust(width, PADDING) for text in texts]
        )
        symbols = np.frombuffer(chunk, np.uint8).reshape(-1, width)
        shift = shifts[: len(texts), None]
        arrivals = _arrival_steps(symbols, steps[: len(texts)], transitions)
        # A character is sampled once for each multiple of the stride among the steps the walk spends on it.
        counts = (arrivals[:, :-1] - 1 & (1 << shift) - 1) + (
            np.diff(arrivals) & RANDOM_TABLE_STEPS - 1
        ) >> shift
        indices = np.flatnonzero(counts > 0)
        indices = indices.repeat(counts.take(indices))
        sampled = symbols.take(indices).tobytes()
        bounds = indices.searchsorted(width * np.arange(len(texts) + 1))
        for text_samples, (start, end) in zip(samples, pairwise(bounds.tolist())):
            text_samples += sampled[start:end]
        steps, offset = arrivals[:, -1], offset + width
    return [
        text_samples[:: 1 << extra_shift]
        for text_samples, extra_shift in zip(samples, (scales - shifts).tolist())
    ]


def _arrival_steps(
    symbols: np.ndarray, steps: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """For each row, starting at its entry in ``steps``, return the arrival step of every symbol plus the exit step."""
    if len(symbols) < MIN_VECTORIZED_TEXTS:
        by_symbol = [memoryview(row) for row in transitions]

        def walk_row(row: bytes, step: int) -> array:
            return array(
                "H", [step, *[step := by_symbol[symbol][step] for symbol in row]]
            )

        return np.array(
            [
                walk_row(row.tobytes(), step)
                for row, step in zip(symbols, steps.tolist())
            ],
            np.uint16,
        )
    arrivals = np.empty((symbols.shape[1] + 1, len(symbols)), np.uint16)
    arrivals[0] = steps
    for indices, next_steps in zip(
        np.left_shift(symbols.T, RANDOM_TABLE_BITS, dtype=np.intp, order="C"),
        arrivals[1:],
    ):
        indices += steps
        steps = transitions.take(indices, out=next_steps, mode="clip")
    return np.ascontiguousarray(arrivals.T)


def random_bytes(key: str, size: int) -> np.ndarray:
    """Generate pseudorandom bytes that are stable across library versions, so stored fingerprints stay comparable."""
    return np.frombuffer(hashlib.shake_128(key.encode()).digest(size), np.uint8)


def _parse_fingerprints(fingerprints: pa.Array) -> list[bytes]:
    return [bytes.fromhex(text or "00") for text in fingerprints.to_pylist()]


def _get_scales(fingerprints: Sequence[bytes]) -> np.ndarray:
    return np.array([entry[0] for entry in fingerprints], int)


def _samples_at(fingerprints: Sequence[bytes], scales: np.ndarray) -> np.ndarray:
    """Return each fingerprint's samples at the given scale (its own or coarser) as a row padded with ``END_SYMBOL``."""
    width = 2 * N_SAMPLES
    downsampled = (
        entry[1 :: 1 << scale - entry[0]]
        for entry, scale in zip(fingerprints, scales.tolist())
    )
    rows = b"".join(
        samples[:width].ljust(width, bytes([END_SYMBOL])) for samples in downsampled
    )
    return np.frombuffer(rows, np.uint8).reshape(-1, width)


def _match_ratio(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    max_length = np.maximum(
        (left != END_SYMBOL).sum(axis=-1), (right != END_SYMBOL).sum(axis=-1)
    ).clip(min=1)
    return (max_length - (left != right).sum(axis=-1, dtype=np.int16)) / max_length


def _band_entries(
    min_likeness: float,
    n_bands: int,
    band_size: int,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each node's LSH buckets. A band hashes the first ``band_size`` available samples in its own random order."""
    sort_keys = (
        random_bytes(f"bands/{seed}", n_bands * 2 * N_SAMPLES * 8)
        .view("<u8")
        .reshape(n_bands, -1)
    )
    for batch in batches:
        fingerprints = _parse_fingerprints(batch["fingerprint"])
        # A fingerprint near the upper bound of its scale can match one at the next scale, so band it at both.
        boundary_indices = [
            i
            for i, entry in enumerate(fingerprints)
            if len(entry) > min_likeness * N_SAMPLES
        ]
        indices = np.array([*range(len(fingerprints)), *boundary_indices])
        scales = _get_scales(fingerprints)[indices] + (
            np.arange(len(indices)) >= len(fingerprints)
        )
        samples = _samples_at([fingerprints[i] for i in indices], scales)
        sizes = (samples != END_SYMBOL).sum(axis=1)
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            buckets = mix64(
                (scales[rows, None] * n_bands + np.arange(n_bands)).astype(np.uint64)
                + GOLDEN_GAMMA
            )
            for positions in np.argsort(sort_keys[:, :size])[:, :band_size].T:
                buckets = mix64(buckets + samples[rows[:, None], positions])
            nodes = np.repeat(batch["node"].to_numpy()[indices[rows]], n_bands)
            yield pa.record_batch(
                {"bucket": buckets.view(np.int64).ravel(), "node": nodes}
            )
