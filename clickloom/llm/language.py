"""Language identification using multinomial naive Bayes over hashed character n-grams.

The posterior only compares known languages, so it is near 1 for one of them even when the text is in none. The model
therefore includes a *background* class of random n-grams, an equal mixture of uniform distributions over the buckets
seen in training and over all buckets. Unknown scripts and gibberish are more likely under it than under any language.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from clickloom.llm.arrays import sizes_to_offsets, runs, split_batches
from clickloom.llm.documents import text_bytes
from clickloom.session import collect_at_most, ensure_min_parallelism

UNDETERMINED = "und"

# Together these limit the broadcast model to 129 MB and the counts collected to the driver to about 540 MB.
MAX_LANGUAGES = 256
BUCKET_BITS = 17

MAX_NGRAM_LENGTH = 3
# Multiplier for 32-bit Fibonacci hashing.
HASH_FACTOR = np.uint32(0x9E3779B1)
BYTES_PER_STEP = 1 << 17


class NgramCounts(NamedTuple):
    """A sparse text-by-bucket count matrix sorted by row, plus a flag for whether each text contains a letter."""

    rows: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray
    has_letter: np.ndarray


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Per-language log priors and a bucket-by-language log probability matrix whose last column is the background."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its score, breaking ties by sorted language order.

        The score is the posterior probability, or 0 if the background class has a higher likelihood than every language.
        """
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            rows, buckets, counts, has_letter = count_ngrams(texts)
            log_likelihoods = np.add.reduceat(
                self.log_probabilities.take(buckets, axis=0) * counts[:, None],
                runs(rows)[0],
            )
            log_joint = log_likelihoods[has_letter, :-1] + self.log_priors
            is_known_language = log_likelihoods[has_letter].argmax(axis=1) < len(
                self.languages
            )
            labels[has_letter] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)
            ]
            scores[has_letter] = is_known_language / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return labels, scores


def fit_language_model(docs: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang``. Duplicate rows are each counted.

    Each task pre-aggregates its counts and emits at most one row per language and bucket. Buckets not seen in training
    get the same low probability in every language. With no labelled rows, the model has no languages. More than
    ``MAX_LANGUAGES`` distinct labels raise ``ValueError`` before any text is read; labels are never dropped.
    """
    labelled_df = docs.filter(col("lang").isNotNull()).select("lang", "text")
    docs_per_language = dict(
        sorted(
            collect_at_most(
                labelled_df.groupBy("lang").count(), MAX_LANGUAGES, "languages"
            )
        )
    )
    language_index = {
        language: index for index, language in enumerate(docs_per_language)
    }

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(language_index) << BUCKET_BITS, np.int64)
        for batch in split_batches(batches, "text", BYTES_PER_STEP):
            rows, buckets, counts, _ = count_ngrams(batch["text"].to_pylist())
            language_ids = np.array(
                [language_index[language] for language in batch["lang"].to_pylist()]
            )
            np.add.at(totals, language_ids[rows] << BUCKET_BITS | buckets, counts)
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "n": totals[cells]})

    partial_counts_df = (
        ensure_min_parallelism(labelled_df)
        .withColumn("text", text_bytes())
        .mapInArrow(count_partition_ngrams, "cell bigint, n bigint")
    )
    cell_totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(language_index), 1 << BUCKET_BITS))
    counts.ravel()[cell_totals["cell"].to_numpy()] = cell_totals["n"].to_numpy()
    class_counts = np.array(list(docs_per_language.values()), float)
    return LanguageModel(
        tuple(docs_per_language),
        np.log(class_counts / class_counts.sum()),
        _log_probabilities(counts, smoothing),
    )


def _log_probabilities(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Convert language-by-bucket counts into the model's smoothed log probability matrix."""
    (n_languages, n_buckets), is_seen = counts.shape, counts.any(axis=0)
    unseen_log_prob = np.log(smoothing / (counts.sum() + smoothing * n_buckets))
    matrix = np.full((n_buckets, n_languages + 1), unseen_log_prob, np.float32)
    for language_id, row in enumerate(counts):
        matrix[is_seen, language_id] = np.log(
            (row[is_seen] + smoothing) / (row.sum() + smoothing * is_seen.sum())
        )
    matrix[:, -1] = np.log((is_seen / max(is_seen.sum(), 1) + 1 / n_buckets) / 2)
    return matrix


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, overwriting columns with those names.

    Predictions use the full text and no other column. Null texts and texts without letters get ``und`` with score 0,
    as do all texts if the model has no languages. A text that matches no known language gets the closest, with score 0.
    """
    prediction = _predict_language(docs.sparkSession, model)
    return ensure_min_parallelism(docs).withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` (default: all known) with a score of at least ``min_score``.

    Texts without letters are always dropped. Unknown scripts and gibberish are dropped unless ``min_score`` is 0.
    If the model has no languages, every text that contains a letter is kept.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    allowed_languages = [
        language
        for language in (model.languages if languages is None else languages)
        if language != UNDETERMINED
    ]
    prediction = _predict_language(docs.sparkSession, model)
    return ensure_min_parallelism(docs).filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    # Broadcast plain arrays, because executors may not be able to import the model's class.
    model_broadcast = spark.sparkContext.broadcast(vars(model))

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        batches = split_batches(
            [pa.record_batch({"text": texts})], "text", BYTES_PER_STEP
        )
        labels, scores = zip(
            *(
                LanguageModel(**model_broadcast.value).predict(
                    batch["text"].to_pylist()
                )
                for batch in batches
            )
        )
        columns = [
            pa.array(np.concatenate(labels), pa.string()),
            np.concatenate(scores),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return predict(text_bytes())


def count_ngrams(texts: Sequence[bytes]) -> NgramCounts:
    """Count hashed character n-grams after lowercasing and collapsing each run of non-word characters to one space."""
    padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    starts = sizes_to_offsets(map(len, padded))[:-1]
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    category_lookup = np.zeros(unique_code_points[-1] + 1, np.uint8)
    category_lookup[unique_code_points] = [
        ord(unicodedata.category(chr(code_point))[0])
        for code_point in unique_code_points.tolist()
    ]
    categories = category_lookup.take(code_points)
    is_letter = categories == ord("L")
    in_word = is_letter | (categories == ord("M"))
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[starts] = True
    symbols = np.maximum(code_points * in_word, ord(" "))[keep_mask]

    cell_dtype = np.min_scalar_type(len(texts) << BUCKET_BITS)
    rows = np.repeat(
        np.arange(len(texts), dtype=cell_dtype) << BUCKET_BITS,
        np.add.reduceat(keep_mask, starts, dtype=int),
    )
    hashes = np.ones(len(symbols) + 1, np.uint32)
    cells = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ symbols[offset:]) * HASH_FACTOR
        cells.append(
            (rows[offset:] | hashes >> 32 - BUCKET_BITS)[
                rows[offset:] == rows[: len(hashes)]
            ]
        )
    cells, counts = np.unique(np.concatenate(cells), return_counts=True)
    rows, buckets = np.divmod(cells.astype(np.int64), 1 << BUCKET_BITS)
    return NgramCounts(rows, buckets, counts, np.logical_or.reduceat(is_letter, starts))
