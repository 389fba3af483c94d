"""Train item vectors, import pretrained ones, and pool them per user."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    isnull,
    lit,
    max_by,
    regexp_extract,
    size,
    struct,
)

from clickloom.defaults import DOMAINS, EMBEDDING_DIM
from clickloom.models.skipgram import SkipGram, learn_vectors
from clickloom.operators.joins import lookup
from clickloom.operators.vectors import embed_clicks, mean_pool_per_user
from clickloom.operators.vocabulary import (
    index_tokens,
    build_reserved_entries,
    add_reserved_entries,
)
from clickloom.session import run_concurrently
from clickloom.sources import files
from clickloom.sources.embedding_files import (
    parse_vector_lines,
    write_vector_text,
    write_word_map,
)
from clickloom.sources.feature_files import FIRST_VERSION, write_features
from clickloom.sources.lines import read_numbered_lines
from clickloom.sources.sequence_files import corpus_folder, read_corpus
from clickloom.sources.tables import has_table, read_ads, read_clicks, read_table
from clickloom.sources.workspace import materialize, store, tidy_workspace

MODEL_FOLDER_PATTERN = re.compile(r"w2v_(\d+)_(\w+)")


class ItemVectors(NamedTuple):
    """A table with ``domain``, ``token`` and ``vector``, and the width of its valid vectors."""

    table: DataFrame
    width: int


def embedding_folder(output_dir: str, domain: str, width: int = EMBEDDING_DIM) -> str:
    return f"{output_dir}/w2v_{width}_{domain}"


def train_item_vectors(
    spark: SparkSession,
    corpus_dir: str,
    output_dir: str,
    domain: str,
    model: SkipGram = SkipGram(),
) -> DataFrame:
    """Train a domain's vectors on the corpus of both cohorts; save the model, parameters, vector text and word map.

    Returns the saved model, with columns domain, token, idx, n, vector and context_vector.
    """
    model_dir = embedding_folder(output_dir, domain, model.width)
    corpus = read_corpus(spark, corpus_folder(corpus_dir, domain))
    with tidy_workspace(spark):
        trained_vectors = learn_vectors(corpus, model).withColumn("domain", lit(domain))
        saved_model = store(
            index_tokens(trained_vectors, model.min_count), f"{model_dir}/model"
        )
    files.write_json(spark, f"{model_dir}/parameters.json", asdict(model))
    run_concurrently(
        spark,
        lambda: write_vector_text(
            saved_model, f"{model_dir}/w2v_embed_{model.width}.txt", model.width
        ),
        lambda: write_word_map(
            add_reserved_entries(saved_model, [domain]), f"{model_dir}/word.map"
        ),
    )
    return saved_model


def infer_vector_width(spark: SparkSession, folder: str, domains: Sequence[str]) -> int:
    """Return the vector width at which ``folder`` has a model for every domain. Raises unless there is exactly one."""
    saved_models = [
        match.groups()
        for name in files.list_names(spark, folder)
        if (match := MODEL_FOLDER_PATTERN.fullmatch(name))
    ]
    widths = sorted(
        {
            int(width)
            for width, _ in saved_models
            if all((width, domain) in saved_models for domain in domains)
        }
    )
    if not widths:
        raise FileNotFoundError(f"no learned vectors of {list(domains)} in {folder}")
    if len(widths) > 1:
        raise ValueError(f"{folder} holds vectors of the widths {widths}; name one")
    return widths[0]


def read_saved_models(
    spark: SparkSession, folder: str, domains: Sequence[str], width: int | None = None
) -> ItemVectors:
    """Read the trained or imported vectors in ``folder``. The result includes ``idx``, so it also serves as a vocabulary.

    ``width`` is required only if the folder has several widths. Raises if a stored vector has a different width.
    """
    if files.exists(spark, f"{folder}/vectors"):
        token_vectors = _read_imported_vectors(spark, folder).filter(
            col("domain").isin(*domains)
        )
        width = (
            width
            or token_vectors.select(F.max(size("vector"))).first()[0]
            or EMBEDDING_DIM
        )
    else:
        width = width or infer_vector_width(spark, folder, domains)
        models = [
            spark.read.parquet(f"{embedding_folder(folder, domain, width)}/model")
            for domain in domains
        ]
        token_vectors = reduce(DataFrame.unionByName, models).select(
            "domain", "token", "idx", "vector"
        )
    if not token_vectors.filter(size("vector") != width).isEmpty():
        raise ValueError(f"{folder} holds vectors whose width is not {width}")
    return ItemVectors(token_vectors, width)


def _read_imported_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Read imported vectors, requiring one file per domain.

    The domain is parsed from the token prefix. Tokens are deduplicated, keeping the last line of each.
    """
    entries = spark.read.parquet(f"{folder}/vectors").withColumn(
        "domain", regexp_extract("token", r"(.*)_\d+", 1)
    )
    entries = entries.filter(col("domain").isin(*DOMAINS))
    ambiguous = (
        entries.groupBy("domain")
        .agg(count_distinct("file_name").alias("n"))
        .filter("n > 1")
        .first()
    )
    if ambiguous:
        raise ValueError(
            f"{folder} holds {ambiguous.n} vector files of domain {ambiguous.domain}"
        )
    last_entry = max_by(struct("idx", "vector"), "idx")
    return (
        entries.groupBy("domain", "token")
        .agg(last_entry.alias("last"))
        .select("domain", "token", "last.*")
    )


def read_item_vectors(
    spark: SparkSession, folder: str, domains: Sequence[str], width: int | None = None
) -> ItemVectors:
    """Read the domains' vectors from the folder's ``token_vectors`` table, falling back to its saved models."""
    if has_table(spark, folder, "token_vectors"):
        token_vectors = read_table(spark, folder, "token_vectors").filter(
            col("domain").isin(*domains)
        )
        return ItemVectors(token_vectors, width or EMBEDDING_DIM)
    return read_saved_models(spark, folder, domains, width)


def write_user_vectors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    domain: str = "creative_id",
    data_version: str = FIRST_VERSION,
    vectors_dir: str | None = None,
    width: int | None = None,
) -> DataFrame:
    """Write each user's mean item vector as the dense feature dataset, and return the unrounded vectors."""
    clicks = read_clicks(spark, input_dir)
    ads = read_ads(spark, input_dir)
    token_vectors, width = read_item_vectors(
        spark, vectors_dir or input_dir, [domain], width
    )
    user_vectors = materialize(
        mean_pool_per_user(
            embed_clicks(clicks, ads, token_vectors, domain, width), width
        ),
        "user-vectors",
    )
    write_features(user_vectors, output_dir, data_version, width=width)
    return user_vectors


def import_vector_lines(
    lines: DataFrame, output_dir: str, width: int = EMBEDDING_DIM
) -> DataFrame:
    """Validate numbered lines of vector files, and write a word map and vectors for each file with no invalid lines.

    Returns all entries, including reserved ones: file_name, idx, token, vector and whether the file was ``accepted``.
    """
    entries = materialize(parse_vector_lines(lines, width), "vector-lines")
    line_errors = entries.select("file_name", isnull("vector").alias("is_bad"))
    all_files = lines.select("file_name", lit(False).alias("is_bad"))
    file_statuses = (
        line_errors.unionByName(all_files)
        .groupBy("file_name")
        .agg((~bool_or("is_bad")).alias("accepted"))
    )
    file_statuses = materialize(file_statuses, "vector-files")
    entries_with_status = lookup(entries, file_statuses, ["file_name"]).unionByName(
        build_reserved_entries(file_statuses), allowMissingColumns=True
    )

    accepted = entries_with_status.filter("accepted").drop("accepted")
    run_concurrently(
        lines.sparkSession,
        lambda: write_word_map(accepted, f"{output_dir}/word_maps", ["file_name"]),
        lambda: store(
            accepted.filter("vector IS NOT NULL"),
            f"{output_dir}/vectors",
            ["file_name"],
        ),
    )
    return entries_with_status


def import_vector_files(
    spark: SparkSession, input_dir: str, output_dir: str, width: int = EMBEDDING_DIM
) -> DataFrame:
    """Run ``import_vector_lines`` on a directory that contains only vector text files."""
    return import_vector_lines(
        read_numbered_lines(spark, input_dir, join_parts=True), output_dir, width
    )
