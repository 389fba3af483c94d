"""Queries that turn raw clicks into model-ready samples: cleaning, sequences, vocabularies, labels and sampling."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    lit,
    size,
    split,
    substring_index,
    when,
)

from clickloom.defaults import (
    AGE,
    COHORTS,
    DOMAINS,
    GENDER,
    MODEL_DOMAINS,
    MODEL_TYPES,
    SEQUENCE_LENGTH,
    USER_KEY,
)
from clickloom.functions.text import to_token
from clickloom.operators import features, sampling, sequences, vocabulary
from clickloom.operators.cleaning import join_clicks_to_ads
from clickloom.operators.membership import flag_matching_rows
from clickloom.plans import cleaning, datasets
from clickloom.plans.classic import CLASS_FACTORS
from clickloom.plans.layouts import BucketedLog, BucketedDomainTables
from clickloom.plans.model_inputs import DENSE_MODEL_TYPE
from clickloom.plans.reports import read_report
from clickloom.plans.sequences import check_corpus, write_sequence_files
from clickloom.queries.sql_parts import AD_COLUMNS, MATCHED_CLICKS_CTE, VOCABULARY_CTE
from clickloom.session import map_concurrently
from clickloom.sources.clean_log import read_clean_log, read_user_counts
from clickloom.sources.embedding_files import write_word_map
from clickloom.sources.feature_files import FIRST_VERSION, read_features
from clickloom.sources.lines import read_lines
from clickloom.sources.sample_files import (
    SequenceLayout,
    parse_dense_samples,
    parse_sequence_samples,
)
from clickloom.sources.sequence_files import corpus_line_of
from clickloom.sources.tables import read_ads, read_clicks, read_labels, read_table
from clickloom.sources.workspace import new_folder


def clean_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back both cohorts' cleaned logs: matched clicks, ``click_times`` clipped, at most 156 per user."""
    output_dir = new_folder(spark, "clean-log")
    cleaning.clean_all(spark, data_dir, output_dir)
    return read_clean_log(spark, output_dir)


def clean_with_derived_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean with caps derived from the train cohort, and return each user's raw, matched, clipped and kept counts."""
    output_dir = new_folder(spark, "clean-log")
    caps = cleaning.clean_with_derived_caps(spark, data_dir, output_dir)
    user_counts = read_user_counts(spark, output_dir)
    cap_cols = [
        lit(caps.user_cap).cast("bigint").alias("user_cap"),
        lit(caps.click_cap).alias("click_cap"),
    ]
    return user_counts.select(
        *USER_KEY, *cap_cols, "n_raw", "n_matched", "n_clipped", "n_kept"
    )


CLEAN_WITH_DERIVED_CAPS_SQL = """
WITH caps AS (
    SELECT (SELECT coalesce(floor(quantile_cont(n, 0.99) + 1e-6), 156)::BIGINT
            FROM (SELECT count(*) AS n FROM click_log WHERE cohort = 'train' GROUP BY user_id)) AS user_cap,
           (SELECT coalesce(floor(quantile_cont(click_times, 0.99) + 1e-6), 2)::INT
            FROM click_log WHERE cohort = 'train') AS click_cap
)
SELECT cohort, user_id, (SELECT user_cap FROM caps) AS user_cap, (SELECT click_cap FROM caps) AS click_cap,
       count(*) AS n_raw, count(ad_id) AS n_matched,
       count(ad_id) FILTER (click_times > (SELECT click_cap FROM caps)) AS n_clipped,
       least(count(ad_id), (SELECT user_cap FROM caps)) AS n_kept
FROM click_log LEFT JOIN ad_catalog USING (cohort, creative_id) GROUP BY cohort, user_id
"""


def _write_bucketed_log(spark: SparkSession, data_dir: str) -> BucketedLog:
    bucketed_log = BucketedLog(spark, new_folder(spark, "bucketed-log"))
    bucketed_log.write(read_clicks(spark, data_dir), read_ads(spark, data_dir))
    return bucketed_log


def enrich_bucketed_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket clicks and ads on the join key, then join, fill nulls and clip ``click_times`` without a shuffle."""
    return _write_bucketed_log(spark, data_dir).enriched()


ENRICH_BUCKETED_CLICKS_SQL = f"""
WITH {MATCHED_CLICKS_CTE}
SELECT * EXCLUDE (position) REPLACE (if(click_times > 2, 2, click_times) AS click_times) FROM matched
"""


def join_bucketed_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three domains' encoded sequences as tables bucketed by user, then join them without a shuffle."""
    tables = BucketedDomainTables(spark, new_folder(spark, "domain-tables"))
    tables.write(_write_bucketed_log(spark, data_dir), MODEL_DOMAINS)
    return tables.join(MODEL_DOMAINS)


JOIN_BUCKETED_DOMAINS_SQL = f"""
WITH {VOCABULARY_CTE},
sequences AS (
    SELECT cohort, user_id, domain, list_resize(list(coalesce(idx, 2) ORDER BY position), 46, 0) AS indexes,
           least(count(*), 46)::INT AS size
    FROM tokens LEFT JOIN vocabulary USING (domain, token) GROUP BY cohort, user_id, domain
)
PIVOT sequences ON domain IN ('creative_id', 'advertiser_id', 'product_id')
USING first(indexes) AS idx, first(size) AS len
"""


def _write_sequences(spark: SparkSession, data_dir: str, domains: Sequence[str]) -> str:
    """Write both cohorts' cleaned logs, sequence files and corpus as gzip text, and return the new output directory."""
    output_dir = new_folder(spark, "sequence-files")

    def write_cohort(cohort: str) -> None:
        cleaning.clean_cohort(spark, data_dir, output_dir, cohort, compression="gzip")
        write_sequence_files(spark, output_dir, cohort, domains, compression="gzip")

    map_concurrently(spark, write_cohort, COHORTS)
    return output_dir


def _with_is_whole(users: DataFrame, cleaned_dir: str) -> DataFrame:
    """Add an ``is_whole`` column that is true if cleaning kept all of the user's matched clicks."""
    downsampled = read_user_counts(users.sparkSession, cleaned_dir).filter(
        "n_kept < n_matched"
    )
    return flag_matching_rows(users, downsampled, USER_KEY, "thinned").withColumn(
        "is_whole", ~col("thinned")
    )


def build_sequence_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the logs, write sequence and corpus files for every domain, and read the sequences back.

    Lines of users downsampled during cleaning are random samples, so they are returned separately in ``drawn_line``.
    """
    output_dir = _write_sequences(spark, data_dir, DOMAINS)
    # Corpus lines have no user ID, so check that the two outputs match and then derive them from the sequence lines.
    check_corpus(spark, output_dir)
    line, is_whole = col("line"), col("is_whole")
    user_id = substring_index(substring_index(line, " ", 1), "_", -1).cast("bigint")
    lines = read_lines(
        spark, f"{output_dir}/sequences", ["cohort", "domain"]
    ).withColumn("user_id", user_id)
    return _with_is_whole(lines, output_dir).select(
        *USER_KEY,
        "domain",
        (size(split(line, " ")) - 1).alias("n_events"),
        when(is_whole, line).alias("line"),
        when(is_whole, corpus_line_of(line)).alias("corpus_line"),
        when(~is_whole, line).alias("drawn_line"),
    )


def order_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matched click with its position in the user's full history and its three model-domain tokens."""
    clicks = sequences.add_click_positions(
        read_clicks(spark, data_dir), read_ads(spark, data_dir), MODEL_DOMAINS
    )
    tokens = [
        to_token(domain, col(domain)).alias(domain.replace("_id", "_token"))
        for domain in MODEL_DOMAINS
    ]
    return clicks.select(*USER_KEY, "position", "time", "click_times", *tokens)


ORDER_USER_CLICKS_SQL = f"""
WITH {MATCHED_CLICKS_CTE}
SELECT cohort, user_id, position, time, click_times, 'creative_id_' || creative_id AS creative_token,
       'advertiser_id_' || advertiser_id AS advertiser_token, 'product_id_' || product_id AS product_token
FROM matched
"""


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each domain's frequent tokens, starting after the three special tokens, and write the word maps."""
    vocab = vocabulary.build_vocabulary(
        read_clicks(spark, data_dir), read_ads(spark, data_dir), DOMAINS
    )
    write_word_map(vocab, new_folder(spark, "word-maps"), ["domain"])
    return vocab


BUILD_VOCABULARY_SQL = f"""
WITH {VOCABULARY_CTE}
SELECT * FROM vocabulary
UNION ALL SELECT domain, unnest(['<Dummy>', 'CLS', 'UNK']), unnest([0, 1, 2]), NULL
FROM (SELECT unnest(string_split('{AD_COLUMNS}', ', ')) AS domain)
"""


def unknown_token_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-vocabulary rate per cohort and domain that results from the minimum token count."""
    return vocabulary.unknown_token_rates(
        read_clicks(spark, data_dir), read_ads(spark, data_dir), DOMAINS
    )


UNKNOWN_TOKEN_RATES_SQL = f"""
WITH {VOCABULARY_CTE},
users AS (
    SELECT cohort, domain, count(*) AS clicks, count(idx) AS known
    FROM tokens LEFT JOIN vocabulary USING (domain, token) GROUP BY cohort, domain, user_id
)
SELECT cohort, domain, sum(clicks)::BIGINT AS n_clicks, sum(clicks - known)::BIGINT AS n_unknown,
       n_unknown / n_clicks AS unknown_rate, count(*) FILTER (known = 0) AS n_users_all_unknown
FROM users GROUP BY cohort, domain
"""


def cls_padded_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each user's creatives and advertisers as CLS-prefixed, padded index sequences for transformer models."""
    clicks = read_clicks(spark, data_dir)
    ads = read_ads(spark, data_dir)
    domains = MODEL_TYPES["txs2"].domains
    vocab = vocabulary.build_vocabulary(clicks, ads, domains)
    return vocabulary.encode_clicks(clicks, ads, vocab, domains, with_cls=True)


CLS_PADDED_SEQUENCES_SQL = f"""
WITH {VOCABULARY_CTE}
SELECT cohort, user_id,
       list_resize([1] || list(coalesce(idx, 2) ORDER BY position) FILTER (domain = 'creative_id'), 46, 0)
           AS creative_id_idx,
       list_resize([1] || list(coalesce(idx, 2) ORDER BY position) FILTER (domain = 'advertiser_id'), 46, 0)
           AS advertiser_id_idx,
       least(max(position) + 1, 46)::INT AS seq_len
FROM tokens LEFT JOIN vocabulary USING (domain, token) GROUP BY cohort, user_id
"""


def sequence_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three-domain age samples as train, two validation and test splits, and read them back."""
    output_dir = new_folder(spark, "sequence-dataset")
    datasets.write_sequence_dataset(spark, data_dir, output_dir, AGE, "rnn3")
    lines = read_lines(
        spark,
        datasets.dataset_folder(output_dir, "rnn3", FIRST_VERSION, AGE),
        ["cohort", "split"],
    )
    index_cols = [
        col(f"idx_{i}").alias(f"{domain}_idx")
        for i, domain in enumerate(MODEL_DOMAINS, 1)
    ]
    samples = parse_sequence_samples(lines, SequenceLayout(len(MODEL_DOMAINS)))
    return samples.select(
        *USER_KEY,
        "split",
        *index_cols,
        "seq_len",
        col("flags").cast("array<int>").alias("onehot"),
    )


def augmented_sample_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three-domain age samples, plus two copies of each long sequence with one random click dropped.

    Returns one row per user with the original ``line``, and the ``dropped_positions`` and ``copy_lines`` of any copies.
    """
    output_dir = new_folder(spark, "augmented-dataset")
    datasets.write_sequence_dataset(spark, data_dir, output_dir, AGE, "rnn3", copies=2)
    ledger = spark.read.parquet(
        datasets.ledger_path(
            datasets.dataset_folder(output_dir, "rnn3", FIRST_VERSION, AGE)
        )
    )
    group_cols = [*USER_KEY, "split", "n_clicks"]
    return sequences.collect_in_order(
        ledger, group_cols, ["copy_no"], ["dropped_position", "line"]
    ).select(
        *group_cols,
        col("line")[0].alias("line"),
        array_compact("dropped_position").alias("dropped_positions"),
        F.slice("line", 2, size("line")).alias("copy_lines"),
    )


def sample_stage_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three-domain age samples and return the row and column counts the job recorded after each stage."""
    output_dir = new_folder(spark, "sequence-dataset")
    datasets.write_sequence_dataset(spark, data_dir, output_dir, AGE, "rnn3")
    stages = read_report(spark, output_dir, f"rnn3_{FIRST_VERSION}_{AGE.name}_stages")
    rows = [
        (i, name, shape["rows"], shape["columns"])
        for i, (name, shape) in enumerate(stages.items(), 1)
    ]
    return spark.createDataFrame(
        rows, "position int, stage string, n_rows bigint, n_columns int"
    )


SAMPLE_STAGE_SHAPES_SQL = f"""
WITH {MATCHED_CLICKS_CTE},
users AS (SELECT DISTINCT cohort, user_id FROM matched),
samples AS (FROM users LEFT JOIN user_labels USING (user_id) WHERE cohort = 'test' OR age BETWEEN 1 AND 10)
SELECT 1 AS position, 'read' AS stage, count(*) AS n_rows, 5 AS n_columns FROM click_log
UNION ALL SELECT 2, 'matched', count(*), 8 FROM matched
UNION ALL SELECT 3, 'encoded', count(*), 6 FROM users
UNION ALL SELECT 4, 'labelled', count(*), 7 FROM samples
UNION ALL SELECT 5, 'written', count(*), 3 FROM samples
"""


def samples_from_sequence_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sequence files and word maps, build each cohort's age samples from only those, and read the lines back.

    Lines of users downsampled during cleaning are random samples, so they are returned separately in ``drawn_line``.
    """
    folder = _write_sequences(spark, data_dir, MODEL_DOMAINS)
    vocab = vocabulary.build_vocabulary(
        read_clicks(spark, data_dir), read_ads(spark, data_dir), MODEL_DOMAINS
    )
    write_word_map(vocab, f"{folder}/maps", ["domain"])
    write = partial(
        datasets.write_samples_from_files,
        spark,
        folder,
        f"{folder}/maps",
        folder,
        labels_dir=data_dir,
    )
    map_concurrently(spark, partial(write, compression="gzip"), COHORTS)
    line, is_whole = col("line"), col("is_whole")
    lines = read_lines(
        spark,
        datasets.dataset_folder(folder, "rnn3", FIRST_VERSION, AGE),
        ["cohort", "split"],
    )
    return _with_is_whole(
        lines.withColumn("user_id", substring_index(line, " ", 1).cast("bigint")),
        folder,
    ).select(
        *USER_KEY,
        "split",
        split(line, " ")[SEQUENCE_LENGTH + 1].cast("int").alias("seq_len"),
        when(is_whole, line).alias("line"),
        when(~is_whole, line).alias("drawn_line"),
    )


def dense_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dense age samples as train, validation and test splits, and read them back."""
    output_dir = new_folder(spark, "dense-dataset")
    map_concurrently(
        spark,
        lambda cohort: datasets.write_dense_dataset(
            spark, data_dir, output_dir, AGE, cohort
        ),
        COHORTS,
    )
    dataset_dir = datasets.dataset_folder(
        output_dir, DENSE_MODEL_TYPE, FIRST_VERSION, AGE
    )
    samples = parse_dense_samples(read_lines(spark, dataset_dir, ["cohort", "split"]))
    return samples.select(
        "user_id",
        "cohort",
        "split",
        "features",
        col("flags").cast("array<int>").alias("onehot"),
    )


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each user's labels as class indexes and one-hot vectors, and add the coarse age group."""
    return features.encode_labels(read_labels(spark, data_dir))


ENCODE_LABELS_SQL = """
SELECT user_id, if(age BETWEEN 1 AND 10, age - 1, NULL) AS age_index,
       if(age_index IS NULL, NULL, [(i = age_index)::INT FOR i IN range(10)]) AS age_onehot,
       [0, 0, 1, 2, 3, 3, 4, 4, 4, 4][age_index + 1] AS age_group,
       if(age_group IS NULL, NULL, [(i = age_group)::INT FOR i IN range(5)]) AS group_onehot,
       if(gender BETWEEN 1 AND 2, gender - 1, NULL) AS gender_index,
       if(gender_index IS NULL, NULL, [1 - gender_index, gender_index]) AS gender_onehot
FROM user_labels
"""


def users_outside_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled users that are not in any model's validation set and are therefore safe to train on."""
    holdout_users = (
        read_table(spark, data_dir, "model_scores").select("user_id").distinct()
    )
    return read_labels(spark, data_dir).join(holdout_users, "user_id", "anti")


USERS_OUTSIDE_HOLDOUT_SQL = "SELECT user_id, age, gender FROM user_labels ANTI JOIN model_scores USING (user_id)"


def augment_drop_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every creative sequence, plus two copies of each long train sequence with one random click dropped."""
    return sequences.augment_drop_one(
        join_clicks_to_ads(read_clicks(spark, data_dir), read_ads(spark, data_dir), [])
    )


def sample_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five random rows from each cohort's click log."""
    return sampling.sample_rows(read_clicks(spark, data_dir), ["cohort"], 5)


def resample_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample each cohort's click log by a factor of 1.2: keep every row and duplicate exactly 20% of them."""
    clicks = read_clicks(spark, data_dir)
    return sampling.resample(clicks, ["cohort"], 1.2).select(
        "cohort", "copy_no", *clicks.drop("cohort").columns
    )


def rebalance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled users in random order, with the minority gender class oversampled by a factor of 1.2."""
    users = read_labels(spark, data_dir).select("user_id", "gender")
    resampled = sampling.rebalance_classes(
        users, "gender", CLASS_FACTORS[GENDER], ["user_id"]
    )
    return sampling.shuffle_rows(resampled, [], ["user_id", "copy_no"]).select(
        "position", *resampled.columns
    )


def shuffle_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feature row with its position in a reproducible random ordering of its cohort."""
    shuffled = sampling.shuffle_rows(
        read_features(spark, data_dir), ["cohort"], ["user_id"]
    )
    return shuffled.select("user_id", "cohort", "position", "features")
