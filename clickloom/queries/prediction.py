"""Queries that train age and gender models and score users with trained or pretrained models.

A training query returns every user's ``split``, true ``label``, ``predicted`` label and class
probabilities ``prob``. Only the ``tr`` split is used for training.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickloom.defaults import AGE, COHORTS, GENDER, TRAIN, USER_KEY, ModelId, Target
from clickloom.functions.labels import class_index_or_unlabelled
from clickloom.models.classifiers import LinearSoftmax
from clickloom.operators.features import attach_labels, filter_valid_features
from clickloom.plans import classic, neural, supplied
from clickloom.plans.datasets import (
    dataset_folder,
    read_dataset,
    write_sequence_dataset,
)
from clickloom.plans.delivered_dataset import read_delivered_dataset
from clickloom.plans.end_to_end import EndToEnd
from clickloom.plans.tuning import tune_classifier
from clickloom.plans.widths import compare_widths
from clickloom.session import map_concurrently
from clickloom.sources.feature_files import FIRST_VERSION, read_features
from clickloom.sources.tables import read_labels, read_table
from clickloom.sources.workspace import materialize, new_folder

VERSION = "0001"
OUTCOME = ("split", "label", "predicted", "prob")


def _load_labelled_features(
    spark: SparkSession, data_dir: str, target: Target
) -> DataFrame:
    users = attach_labels(
        filter_valid_features(read_features(spark, data_dir)),
        read_labels(spark, data_dir),
        target,
    )
    return materialize(users, "labelled-features")


def boosted_trees_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees for gender on dense features, oversampling the minority class by a factor of 1.2."""
    return classic.train_classifier(
        spark, data_dir, new_folder(spark, "models"), ModelId("trees", GENDER, VERSION)
    )


def boosted_trees_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees for the ten age bands on dense features."""
    return classic.train_classifier(
        spark, data_dir, new_folder(spark, "models"), ModelId("trees", AGE, VERSION)
    )


def tune_dense_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best gender model from two boosted-tree depths and two MLPs by three-fold cross-validation."""
    return tune_classifier(
        spark, data_dir, new_folder(spark, "models"), ModelId("tuned", GENDER, VERSION)
    )


def softmax_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear age baseline to convergence on all labelled users; return scores and the final ``objective``."""
    users = _load_labelled_features(spark, data_dir, AGE)
    estimator = LinearSoftmax()
    classifier = classic.fit_on_all_labelled(
        users, new_folder(spark, "softmax-age"), AGE, estimator
    )
    scored = classifier.score(users).select(
        "user_id", "cohort", "label", "predicted", "prob"
    )
    return scored.withColumn("objective", lit(estimator.objective(classifier, scored)))


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a gender model, then score all users in a separate job that loads it from the model directory."""
    model_dir = (
        f"{new_folder(spark, 'models')}/{ModelId('linear', GENDER, VERSION).name}"
    )
    classic.fit_on_all_labelled(
        _load_labelled_features(spark, data_dir, GENDER),
        model_dir,
        GENDER,
        classic.QUICK_LINEAR,
    )
    return classic.score_with_saved_model(
        spark, data_dir, model_dir, labels_dir=data_dir
    ).select(
        "user_id",
        "cohort",
        class_index_or_unlabelled(col("label")).alias("y_true"),
        (col("predicted") - 1).alias("y_pred"),
        "prob",
        col("predicted").alias(GENDER.export_column),
    )


def train_mlp_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a six-layer MLP for age for 50 epochs, evaluating after each epoch."""
    run = neural.train_dense_network(
        spark, data_dir, new_folder(spark, "models"), ModelId("mlp", AGE, VERSION)
    )
    return run.folder.scores().select("user_id", "cohort", *OUTCOME)


def train_recurrent_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an age LSTM on creative and advertiser embeddings, with focal loss, for 50 epochs."""
    run = neural.train_sequence_network(
        spark, data_dir, new_folder(spark, "models"), ModelId("rnn2", AGE, VERSION)
    )
    return run.folder.scores().select(*USER_KEY, *OUTCOME)


def train_side_recurrent_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the age LSTM with gender-crossed category flags as side features and an auxiliary age-group head.

    Gender is predicted out of fold for all users, so held-out users are evaluated the same way as test users.
    """
    output_dir = new_folder(spark, "models")
    model_id = ModelId("rnn2cross", AGE, VERSION)
    gender_model_id = ModelId("folds", GENDER, VERSION)
    config = replace(neural.RECURRENT_TRAINING, group_weight=0.5)
    classic.predict_out_of_fold(spark, data_dir, output_dir, gender_model_id)
    gender_kwargs = {
        "gender_model": gender_model_id.name,
        "gender_dir": output_dir,
        "out_of_fold": True,
    }
    run = neural.train_sequence_network(
        spark, data_dir, output_dir, model_id, config, **gender_kwargs
    )
    return run.folder.scores().select(*USER_KEY, *OUTCOME, "predicted_group")


def train_from_sample_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sample files, then train the three-domain age LSTM from them and their vocabulary's embedding table."""
    output_dir = new_folder(spark, "models")
    model_id = ModelId("rnn3", AGE, VERSION)
    write_sequence_dataset(spark, data_dir, output_dir, model_id.target, model_id.kind)
    dataset = read_dataset(
        spark,
        dataset_folder(output_dir, model_id.kind, FIRST_VERSION, AGE),
        AGE,
        data_dir,
    )
    run = neural.train_on_samples(
        dataset, output_dir, model_id, neural.RECURRENT_TRAINING
    )
    return run.folder.scores().select(*USER_KEY, *OUTCOME)


def train_from_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three-domain age LSTM using only delivered word maps, embedding files and sample files."""
    output_dir = new_folder(spark, "models")
    model_id = ModelId("rnn3", AGE, VERSION)
    dataset = read_delivered_dataset(
        read_table(spark, data_dir, "dataset_lines"), model_id.kind, AGE, output_dir
    )
    run = neural.train_on_samples(
        dataset, output_dir, model_id, neural.RECURRENT_TRAINING
    )
    return run.folder.scores().select(*USER_KEY, *OUTCOME)


def train_transformer_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an age transformer on CLS-prefixed creative and advertiser embeddings, as an extra ensemble member."""
    run = neural.train_sequence_network(
        spark, data_dir, new_folder(spark, "models"), ModelId("txs2", AGE, VERSION)
    )
    return run.folder.scores().select(*USER_KEY, *OUTCOME)


def resume_recurrent_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a gender LSTM for 10 epochs, resume it to epoch 30 in a second run, and return the learning curve."""
    output_dir = new_folder(spark, "models")
    model_id = ModelId("rnn2", GENDER, VERSION)
    config = replace(neural.RECURRENT_TRAINING, epochs=30)
    neural.train_sequence_network(
        spark, data_dir, output_dir, model_id, config, stop_after=10
    )
    run = neural.train_sequence_network(spark, data_dir, output_dir, model_id, config)
    return run.curve().select("epoch", "split", "run_no", "n_users", "loss", "accuracy")


def sequence_head_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit age and age-group heads on the frozen pretrained LSTM's hidden states and the category flags."""
    run = neural.train_sequence_head(
        spark, data_dir, new_folder(spark, "models"), ModelId("head", AGE, VERSION)
    )
    return run.folder.scores().select(*USER_KEY, *OUTCOME, "predicted_group")


def score_with_saved_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the age LSTM on the train cohort, then score each cohort in a separate run that loads the saved model."""
    output_dir = new_folder(spark, "models")
    run = neural.train_sequence_network(
        spark, data_dir, output_dir, ModelId("rnn2", AGE, VERSION), cohorts=[TRAIN]
    )
    score_cohort = partial(
        neural.score_with_saved_network,
        spark,
        run.folder.path,
        data_dir,
        f"{output_dir}/scored",
    )
    scored = reduce(
        DataFrame.unionByName, map_concurrently(spark, score_cohort, COHORTS)
    )
    users = scored.join(
        run.folder.scores().select(*USER_KEY, "split"), list(USER_KEY), "left"
    )
    return users.select(
        *USER_KEY,
        "seq_len",
        "n_unknown",
        "split",
        "prob",
        col("predicted").alias(AGE.export_column),
    )


def out_of_fold_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold gender predictions for every user, from five-fold cross-validation of a linear model."""
    model_id = ModelId("folds", GENDER, VERSION)
    scored = classic.predict_out_of_fold(
        spark, data_dir, new_folder(spark, "models"), model_id
    )
    return scored.withColumnRenamed("predicted", GENDER.export_column)


def compare_vector_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the dense age network on pooled creative embeddings trained with 32, 64 and 128 dimensions."""
    return compare_widths(spark, data_dir, new_folder(spark, "widths"), [32, 64, 128])


def score_recurrent_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every user's age probabilities with the pretrained two-domain LSTM, and export the test cohort."""
    scored = supplied.score_sequences(spark, data_dir, new_folder(spark, "models"))
    return scored.withColumnRenamed("predicted", AGE.export_column)


def score_dense_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict age probabilities per feature row with the pretrained dense network; null for invalid features."""
    return supplied.score_features(spark, data_dir).withColumnRenamed(
        "predicted", AGE.export_column
    )


def raw_logs_to_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the logs, train creative embeddings, pool them per user, fit both targets and publish test predictions."""
    job = EndToEnd(spark, data_dir, new_folder(spark, "end-to-end"))
    job.run()
    return job.result()
