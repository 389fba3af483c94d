"""Streaming queries, each of which replays a stored table in several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.defaults import AGE
from clickloom.queries.sql_parts import MATCHED_CLICKS_CTE, MAJORITY_VOTE_CTE
from clickloom.sources.workspace import new_folder
from clickloom.streaming.catalogue import run_on_table


def _run_stream(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    return run_on_table(spark, name, data_dir, new_folder(spark, name))


def stream_clean_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean click log by enriching incoming clicks and clipping their click counts."""
    return _run_stream(spark, "clean-log", data_dir)


STREAM_CLEAN_CLICKS_SQL = f"""
WITH {MATCHED_CLICKS_CTE}
SELECT * EXCLUDE (position) REPLACE (if(click_times > 2, 2, click_times) AS click_times) FROM matched
"""


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count rows, distinct users and clipped clicks per day, including late-arriving clicks."""
    return _run_stream(spark, "daily-activity", data_dir)


STREAM_DAILY_ACTIVITY_SQL = """
SELECT cohort, time, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       sum(least(coalesce(click_times, 0), 2))::BIGINT AS n_clicks
FROM click_log GROUP BY ALL
"""


def stream_user_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally track each user's earliest 46 creatives and advertisers, handling out-of-order clicks."""
    return _run_stream(spark, "user-sequences", data_dir)


STREAM_USER_SEQUENCES_SQL = f"""
WITH {MATCHED_CLICKS_CTE}
SELECT cohort, user_id, count(*) AS n_clicks, max(time) AS last_time,
       list(creative_id ORDER BY position)[:46] AS creative_ids,
       list(advertiser_id ORDER BY position)[:46] AS advertiser_ids
FROM matched GROUP BY cohort, user_id
"""


def stream_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's age from their mean creative vector, updating the prediction as clicks arrive."""
    user_scores = _run_stream(spark, "user-scores", data_dir)
    return user_scores.drop("n_clicks").withColumnRenamed(
        "predicted", AGE.export_column
    )


def stream_vote_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the majority vote as exports from the ensemble members arrive."""
    return _run_stream(spark, "vote-fusion", data_dir)


STREAM_VOTE_FUSION_SQL = f"WITH {MAJORITY_VOTE_CTE} SELECT target, user_id, n_votes, predicted, max_freq FROM voted"
