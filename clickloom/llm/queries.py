"""Queries that run each operator with its standard settings, given a Spark session and a data folder.

The folder contains the tables listed in ``SCHEMAS``, each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    flatten,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from clickloom.llm.chats import format_chats
from clickloom.llm.edit_distance import verify_groups
from clickloom.llm.edit_fingerprints import fingerprint_documents
from clickloom.llm.exact_dedup import find_exact_duplicates
from clickloom.llm.html_text import extract_main_text
from clickloom.llm.language import fit_language_model, identify_languages
from clickloom.llm.lexical_search import rank_documents
from clickloom.llm.licenses import scan_licenses
from clickloom.llm.mixing import mix_sources
from clickloom.llm.packing import pack_documents
from clickloom.llm.periodic_runs import collapse_periodic_runs
from clickloom.llm.simhash import simhash_groups
from clickloom.llm.substring_dedup import remove_repeated_words
from clickloom.llm.suffix_dedup import remove_repeated_bytes
from clickloom.llm.tokens import read_ranks

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "benchmark": "item_id bigint, text string",
}
# The most common license notices, whose positions are reported separately.
BASE_NOTICES = ("gnu general public license", "apache license", "cc by", "mit license")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the largest doc_id among the documents with identical text."""
    return find_exact_duplicates(read_table(spark, folder, "documents"), keep="largest")


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 35-word windows that occur more than once, and summarize the result per document."""
    deduped_df = remove_repeated_words(
        read_table(spark, folder, "documents"), window=35
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and summarize the result per document."""
    deduped_df = remove_repeated_bytes(
        read_table(spark, folder, "documents"), length=50
    )
    summary_cols = [
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    ]
    return deduped_df.select("doc_id", "n_bytes", "n_removed", *summary_cols)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's SimHash over three-word shingles and its connected component at Hamming radius 3."""
    groups_df = simhash_groups(
        read_table(spark, folder, "documents"), shingle_length=3, radius=3
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations as ChatML with assistant spans, dropping any that is a prefix of another."""
    return format_chats(read_table(spark, folder, "conversations"))


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all document tokens into batches of 65,536, using 16 length buckets up to 4,096."""
    return pack_documents(read_table(spark, folder, "documents"), read_ranks())


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by BM25 with k1 = 0.8 and b = 0.9."""
    return rank_documents(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "benchmark"),
        top=10,
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses each document mentions, the resulting terms, and the positions of ``BASE_NOTICES``."""
    licenses_df = scan_licenses(read_table(spark, folder, "documents"))
    base_mentions = F.filter(
        "mentions", lambda mention: mention["phrase"].isin(*BASE_NOTICES)
    )
    return licenses_df.withColumn("base", base_mentions).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(sort_array(array_distinct(flatten("base.labels"))), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
        "terms",
    )


def periodic_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find and collapse each document's periodic runs of at least six words and at least four repeats."""
    return collapse_periodic_runs(
        read_table(spark, folder, "documents"), min_length=6, min_repeats=4
    )
