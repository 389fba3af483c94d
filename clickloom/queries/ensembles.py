"""Queries for ensembling models and building the submission."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickloom.defaults import AGE, TARGETS, Target
from clickloom.operators import ensembles, voting
from clickloom.operators.evaluation import filter_final_epoch
from clickloom.plans.submission import fuse_exports, fusion_id, submit
from clickloom.queries.evaluation import read_labelled_scores, read_valid_scores
from clickloom.queries.sql_parts import VALID_SCORES_CTE, MAJORITY_VOTE_CTE
from clickloom.session import map_concurrently
from clickloom.sources.tables import read_table
from clickloom.sources.workspace import new_folder

# Individual models whose exports are used in the submission.
CHOSEN_AGE_MODEL = "rnn2_age_0101"
CHOSEN_GENDER_MODEL = "rnn2_gender_0202"
VERSION = "0001"


def _read_exports_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "model_exports"), read_table(
        spark, data_dir, "model_runs"
    )


def fuse_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each target's ensemble exports by majority vote and write the result as a standard model export."""
    members = voting.ensemble_members(read_table(spark, data_dir, "model_runs"))
    output_dir = new_folder(spark, "fusion")

    def fuse_target(target: Target) -> DataFrame:
        return fuse_exports(
            spark, [data_dir], output_dir, target, VERSION, members.get(target.name, [])
        )

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, fuse_target, TARGETS.values())
    )


FUSE_PREDICTIONS_SQL = f"WITH {MAJORITY_VOTE_CTE} SELECT target, user_id, votes, predicted, max_freq FROM voted"


def vote_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by the number of ensemble members that voted for the winning label."""
    exports, runs = _read_exports_and_runs(spark, data_dir)
    return voting.vote_agreement(
        voting.majority_vote(exports, voting.ensemble_members(runs))
    )


VOTE_AGREEMENT_SQL = f"WITH {MAJORITY_VOTE_CTE} SELECT target, max_freq, count(*) AS cnt FROM voted GROUP BY ALL"


def most_frequent_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most frequent label across all models, in an ensemble or not. Ties go to the lowest label."""
    return voting.most_frequent_label(*_read_exports_and_runs(spark, data_dir))


_PREDICTIONS = """
predictions AS (
    SELECT DISTINCT target, model_name, user_id, predicted
    FROM model_exports JOIN model_runs USING (model_name) WHERE predicted IS NOT NULL
)"""

MOST_FREQUENT_LABEL_SQL = f"""
WITH {_PREDICTIONS}
SELECT target, user_id, sum(n)::INT AS n_votes, first(predicted ORDER BY n DESC, predicted) AS predicted,
       max(n)::INT AS max_freq
FROM (SELECT target, user_id, predicted, count(*) AS n FROM predictions GROUP BY ALL) GROUP BY target, user_id
"""


def model_pair_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise model agreement on test users, to help select diverse ensemble members."""
    return voting.pair_agreement(*_read_exports_and_runs(spark, data_dir))


MODEL_PAIR_AGREEMENT_SQL = f"""
WITH {_PREDICTIONS}
SELECT a.model_name AS model_a, b.model_name AS model_b, target, count(*) AS n_users,
       count(*) FILTER (a.predicted = b.predicted) AS n_agree, n_agree / n_users AS agreement
FROM predictions a JOIN predictions b USING (target, user_id)
WHERE a.model_name < b.model_name GROUP BY model_a, model_b, target
"""


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each user's class probabilities over all models' final epochs and predict the most probable class."""
    return ensembles.soft_vote(filter_final_epoch(read_valid_scores(spark, data_dir)))


_MEAN_PROB = "[list_sum([p[i] FOR p IN probs]) / len(probs) FOR i IN range(1, len(probs[1]) + 1)]"

SOFT_VOTE_SQL = f"""
WITH {VALID_SCORES_CTE},
users AS (
    SELECT target, user_id, list(prob ORDER BY model_name) AS probs
    FROM (SELECT * FROM usable QUALIFY epoch = max(epoch) OVER (PARTITION BY model_name)) GROUP BY ALL
)
SELECT target, user_id, len(probs)::INT AS n_models, {_MEAN_PROB} AS prob,
       list_position(prob, list_max(prob))::INT AS predicted
FROM users
"""


def ensemble_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of each ensemble member, hard voting and soft voting on the same users."""
    return ensembles.ensemble_accuracy(
        filter_final_epoch(read_labelled_scores(spark, data_dir))
    )


ENSEMBLE_ACCURACY_SQL = f"""
WITH {VALID_SCORES_CTE},
compared AS (
    SELECT *, count(*) OVER (PARTITION BY target, user_id, predicted) AS freq FROM finished WHERE vote_order NOTNULL
    QUALIFY count(*) OVER (PARTITION BY target, user_id) = count(DISTINCT model_name) OVER (PARTITION BY target)
),
users AS (
    SELECT target, label, first(predicted ORDER BY freq DESC, vote_order, model_name) AS voted,
           list(prob ORDER BY vote_order, model_name) AS probs
    FROM compared GROUP BY target, user_id, label
),
verdicts AS (
    SELECT target, model_name AS method, predicted = label AS is_right FROM compared
    UNION ALL SELECT target, 'hard_vote', voted = label FROM users
    UNION ALL SELECT target, 'soft_vote', list_position(prob, list_max(prob)) = label
    FROM (SELECT *, {_MEAN_PROB} AS prob FROM users)
)
SELECT target, method, count(*) AS n_users, avg(is_right::INT) AS accuracy FROM verdicts GROUP BY ALL
"""


def greedy_ensemble_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order models by greedy forward selection, maximising soft-voting accuracy on the first validation split."""
    return ensembles.select_ensemble_greedily(
        filter_final_epoch(read_labelled_scores(spark, data_dir)).filter(
            "split = 'va_1'"
        )
    )


def _write_submission(
    spark: SparkSession, model_dirs: list[str], age_model: str
) -> DataFrame:
    """Write the submission without validating model names: they are hardcoded, so no rows just means no export yet."""
    output_dir = new_folder(spark, "submit")
    submission = submit(
        spark,
        model_dirs,
        output_dir,
        age_model,
        CHOSEN_GENDER_MODEL,
        VERSION,
        check_names=False,
    )
    return submission.rows.withColumn("publishable", lit(submission.published))


def _submission_sql(ages_cte: str) -> str:
    return f"""
WITH {ages_cte},
genders AS (SELECT DISTINCT user_id, predicted FROM model_exports WHERE model_name = '{CHOSEN_GENDER_MODEL}')
SELECT user_id, ages.predicted AS predicted_age, genders.predicted AS predicted_gender,
       NOT EXISTS (FROM ages WHERE predicted NOT BETWEEN 1 AND 10)
           AND NOT EXISTS (FROM genders WHERE predicted NOT BETWEEN 1 AND 2) AS publishable
FROM ages LEFT JOIN genders USING (user_id)
"""


def build_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the selected age and gender exports. The submission file is written only if all labels are in range."""
    return _write_submission(spark, [data_dir], CHOSEN_AGE_MODEL)


BUILD_SUBMISSION_SQL = _submission_sql(
    f"ages AS (SELECT DISTINCT user_id, predicted FROM model_exports WHERE model_name = '{CHOSEN_AGE_MODEL}')"
)


def fused_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the submission from the age ensemble's majority vote and the selected gender export."""
    members = voting.ensemble_members(read_table(spark, data_dir, "model_runs"))
    fusion_dir = new_folder(spark, "fusion")
    fuse_exports(spark, [data_dir], fusion_dir, AGE, VERSION, members.get(AGE.name, []))
    return _write_submission(
        spark, [fusion_dir, data_dir], fusion_id(AGE, VERSION).name
    )


FUSED_SUBMISSION_SQL = _submission_sql(
    f"{MAJORITY_VOTE_CTE}, ages AS (SELECT user_id, predicted FROM voted WHERE target = 'age')"
)
