"""Majority voting over a stream of model exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, size

from clickloom.operators.voting import majority_vote
from clickloom.sources.increments import BatchedTables, UpsertTable
from clickloom.streaming.job import StreamJob

VOTE_SCHEMA = "target string, user_id bigint, n_votes int, predicted int, max_freq int"


def vote_fusion(
    exports: DataFrame, members: Mapping[str, Sequence[str]], output_dir: str
) -> StreamJob:
    """Maintain each user's majority-vote label.

    The state store holds one vote per ensemble member and user, so duplicate rows are not counted twice.
    A user's votes are buffered until the first member's prediction for that user arrives.
    """
    fused = (
        majority_vote(exports, members)
        .withColumn("n_votes", size(array_compact("votes")))
        .drop("votes")
    )
    table = UpsertTable(
        BatchedTables(exports.sparkSession, output_dir),
        "fused",
        ("target", "user_id"),
        VOTE_SCHEMA,
    )
    return StreamJob.upserting(fused, table)
