"""Turn raw documents into training batches: filter by language, deduplicate, mix and pack.

Each stage takes a session, the previous stage's output and the data folder. All stages except the last
preserve their input columns. Edge cases are handled by the underlying operators; see ``clickloom.llm``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from clickloom.llm.exact_dedup import drop_exact_duplicates
from clickloom.llm.language import fit_language_model, filter_by_language
from clickloom.llm.mixing import mix_sources
from clickloom.llm.packing import pack_documents
from clickloom.llm.queries import read_table
from clickloom.llm.simhash import drop_near_duplicates
from clickloom.llm.tokens import read_ranks
from clickloom.session import build_session
from clickloom.sources.workspace import (
    drop_materialized,
    materialize_and_release_shuffles,
    tidy_workspace,
)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents, and drop texts with no letters or an ambiguous language."""
    return filter_by_language(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates with SimHash, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_length=3, radius=3)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, upweighting small sources. A document sampled twice appears as a duplicate row."""
    return mix_sources(docs, numbered=False)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and assign each of its chunks to a slot in a batch."""
    return pack_documents(docs, read_ranks())


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    previous_tables = []
    for name, stage in STAGES:
        with tidy_workspace(spark) as retain:
            docs = retain(
                materialize_and_release_shuffles(stage(spark, docs, sf_dir), name)
            )
        drop_materialized(*previous_tables)
        previous_tables = [docs]
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training batches."
    )
    parser.add_argument(
        "--input", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the batches, as Parquet"
    )
    args, spark = parser.parse_args(), build_session()
    with tidy_workspace(spark):
        run(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
