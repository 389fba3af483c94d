"""Queries for importing and exporting files shared with external tools or produced in earlier periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from clickloom.defaults import MODEL_DOMAINS
from clickloom.operators import vocabulary
from clickloom.plans.deliveries import ClickIngestionStore, UserSequenceTable
from clickloom.plans.embeddings import import_vector_lines
from clickloom.plans.model_inputs import DENSE_MODEL_TYPE
from clickloom.plans.register import read_runs, record_runs
from clickloom.queries.sql_parts import CLICK_LINES_CTE
from clickloom.sources.click_files import (
    CLICK_FIELD_FORMATS,
    STATUS_OK,
    read_click_lines,
)
from clickloom.sources.embedding_files import parse_word_map
from clickloom.sources.feature_files import feature_path, read_features, write_features
from clickloom.sources.lines import get_last_value_per_key, read_lines
from clickloom.sources.run_log import RunLog
from clickloom.sources.sample_files import (
    parse_dense_samples,
    parse_samples_by_model_type,
)
from clickloom.sources.sequence_files import parse_corpus_lines, parse_sequence_lines
from clickloom.sources.tables import read_clicks, read_table, union_cohorts
from clickloom.sources.workspace import new_folder

_NUMBER = r"'-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?'"
_FINITE_NUMBER = f"regexp_full_match(x, {_NUMBER}) AND isfinite(try_cast(x AS FLOAT))"
_WHITE_SPACE_FIELDS = (
    r"[x FOR x IN regexp_split_to_array(line, '[ \t\n\v\f\r]') IF x <> '']"
)


def _read_stage_lines(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "stage_lines").filter(col("kind") == kind)


def _read_domain_lines(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return _read_stage_lines(spark, data_dir, kind).withColumnRenamed(
        "subject", "domain"
    )


def ingest_click_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered click files and return every line, valid or quarantined, with its status."""
    store = ClickIngestionStore(spark, new_folder(spark, "click-intake"))
    store.load(read_click_lines(spark, data_dir))
    lines = (
        store.clicks()
        .withColumn("status", lit(STATUS_OK))
        .unionByName(store.quarantine(), allowMissingColumns=True)
    )
    return lines.select(
        "file_name", "line_no", "cohort", "status", *CLICK_FIELD_FORMATS
    )


INGEST_CLICK_FILES_SQL = f"WITH {CLICK_LINES_CTE} SELECT * FROM parsed"


def merge_new_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the click log per user, upsert the delivered click files into that table, and return the result."""
    table = UserSequenceTable(spark, new_folder(spark, "user-sequences"))
    table.initialise(read_clicks(spark, data_dir))
    table.merge(read_click_lines(spark, data_dir))
    return table.read()


MERGE_NEW_CLICKS_SQL = f"""
WITH {CLICK_LINES_CTE}
SELECT cohort, user_id, count(*) AS n_clicks, max(time) AS last_time,
       list(creative_id ORDER BY time, creative_id)[:46] AS creative_ids,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS action
FROM (SELECT cohort, user_id, time, creative_id, false AS is_new FROM click_log
      UNION ALL SELECT cohort, user_id, time, creative_id, true FROM parsed WHERE status = 'ok')
GROUP BY cohort, user_id
"""


def export_feature_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each cohort's dense features to CSV with four decimal places, and read back each user's line."""
    output_dir = new_folder(spark, "feature-csv")
    write_features(read_features(spark, data_dir), output_dir)
    lines = union_cohorts(
        lambda cohort: read_lines(spark, feature_path(output_dir, cohort))
    )
    user_id = substring_index("line", ",", 1).try_cast("bigint")
    return lines.filter(~col("line").startswith("user_id")).select(
        user_id.alias("user_id"), "cohort", "line"
    )


EXPORT_FEATURE_CSV_SQL = """
SELECT user_id, cohort,
       user_id || ',' || array_to_string([if(isfinite(x), printf('%.4f', x::DOUBLE), '') FOR x IN features], ',')
           AS line
FROM user_features WHERE len(features) = 64
"""

_SEQUENCES = r"""
sequences AS (
    SELECT data_version, file_name, line_no, subject AS domain, ok, fields[1][6:]::BIGINT AS user_id,
           [split_part(x, ':', 1) FOR x IN fields[2:]] AS tokens,
           [split_part(x, ':', 2)::INT FOR x IN fields[2:]] AS times,
           [try_cast(split_part(x, ':', 3) AS INT) FOR x IN fields[2:]] AS click_times
    FROM (SELECT *, regexp_full_match(line, 'user_\d{1,18}( [^ :]+:\d{1,9}:(\d{1,9}|\\N))+') AS ok,
                 if(ok, string_split(line, ' '), NULL) AS fields
          FROM stage_lines WHERE kind = 'sequence')
)"""


def read_sequence_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored sequence files into typed arrays. Malformed lines have ``ok`` set to false."""
    parsed = parse_sequence_lines(_read_domain_lines(spark, data_dir, "sequence"))
    return parsed.select(
        "file_name",
        "line_no",
        "domain",
        "ok",
        "user_id",
        "tokens",
        "times",
        "click_times",
    )


READ_SEQUENCE_FILES_SQL = (
    f"WITH {_SEQUENCES} SELECT * EXCLUDE (data_version) FROM sequences"
)


def corpus_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each token's occurrences and the lines containing it, per data version and domain, across all cohorts."""
    corpus = parse_corpus_lines(_read_domain_lines(spark, data_dir, "corpus"))
    return vocabulary.corpus_token_counts(corpus, ["data_version", "domain"])


CORPUS_TOKEN_COUNTS_SQL = f"""
SELECT data_version, subject AS domain, token, count(*) AS n, count(DISTINCT (file_name, line_no)) AS n_lines
FROM (SELECT *, unnest({_WHITE_SPACE_FIELDS}) AS token FROM stage_lines WHERE kind = 'corpus') GROUP BY ALL
"""


def read_dense_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored dense sample files into user ID, features and label. Malformed lines have ``ok`` set to false."""
    lines = _read_stage_lines(spark, data_dir, "sample").filter(
        col("subject") == DENSE_MODEL_TYPE
    )
    return parse_dense_samples(lines).select(
        "file_name", "line_no", "ok", "user_id", "features", "label"
    )


_FLAGGED_LABEL = "if(list_bool_or([x <> 0 FOR x IN flags]), list_position(flags, list_max(flags))::INT, NULL)"

READ_DENSE_SAMPLES_SQL = f"""
WITH checked AS (
    SELECT *, [x FOR x IN string_split(line, ' ') IF x <> ''] AS fields,
           len(fields) = 75 AND regexp_full_match(fields[1], '[0-9]{{1,18}}')
               AND len([x FOR x IN fields IF {_FINITE_NUMBER}]) = 75 AS ok,
           if(ok, fields, NULL) AS good, good[66:]::FLOAT[] AS flags
    FROM stage_lines WHERE kind = 'sample' AND subject = 'mlp'
)
SELECT file_name, line_no, ok, good[1]::BIGINT AS user_id, good[2:65]::FLOAT[] AS features, {_FLAGGED_LABEL} AS label
FROM checked
"""


def read_sequence_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored sequence samples using each model type's layout. Malformed lines have ``ok`` set to false."""
    lines = _read_stage_lines(spark, data_dir, "sample").filter(
        col("subject") != DENSE_MODEL_TYPE
    )
    columns = [
        "file_name",
        "line_no",
        "ok",
        "user_id",
        "idx_1",
        "idx_2",
        "idx_3",
        "seq_len",
        "label",
        "side",
    ]
    return parse_samples_by_model_type(lines, col("subject")).select(*columns)


READ_SEQUENCE_SAMPLES_SQL = f"""
WITH checked AS (
    SELECT *, [x FOR x IN string_split(line, ' ') IF x <> ''] AS fields,
           47 * CASE WHEN subject IN ('rnn2', 'rnn2cate', 'rnn2gender', 'rnn2cross', 'rnn2concat', 'txs2') THEN 2
                     WHEN subject = 'rnn3' THEN 3 ELSE 1 END AS n_integers,
           CASE subject WHEN 'rnn2cate' THEN 25 WHEN 'rnn2gender' THEN 11 WHEN 'rnn2cross' THEN 40
                        WHEN 'rnn2concat' THEN 26 ELSE 10 END AS n_decimals,
           len(fields) = 1 + n_integers + n_decimals AND regexp_full_match(fields[1], '[0-9]{{1,18}}')
               AND list_bool_and([regexp_full_match(x, '[0-9]{{1,9}}') FOR x IN fields[2:n_integers + 1]])
               AND len([x FOR x IN fields[n_integers + 2:] IF {_FINITE_NUMBER}]) = n_decimals AS ok
    FROM stage_lines WHERE kind = 'sample' AND subject <> 'mlp'
)
SELECT file_name, line_no, ok, good[1]::BIGINT AS user_id, good[2:47]::INT[] AS idx_1,
       if(n_integers > 47, good[49:94], NULL)::INT[] AS idx_2, if(n_integers > 94, good[96:141], NULL)::INT[] AS idx_3,
       good[48]::INT AS seq_len, {_FLAGGED_LABEL} AS label, good[n_integers + 12:]::FLOAT[] AS side
FROM (SELECT *, if(ok, fields, NULL) AS good, good[n_integers + 2:n_integers + 11]::FLOAT[] AS flags FROM checked)
"""


def encode_sequence_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each data version's stored sequences with its stored word maps, and join the domains per user."""
    key_columns = ["data_version", "domain"]
    sequences = parse_sequence_lines(
        _read_domain_lines(spark, data_dir, "sequence")
    ).filter("ok")
    word_map = parse_word_map(_read_domain_lines(spark, data_dir, "word_map"))
    return vocabulary.encode_token_sequences(
        get_last_value_per_key(sequences, [*key_columns, "user_id"], "tokens"),
        get_last_value_per_key(word_map, [*key_columns, "token"], "idx"),
        ["data_version"],
        MODEL_DOMAINS,
    )


ENCODE_SEQUENCE_FILES_SQL = rf"""
WITH {_SEQUENCES},
word_map AS (
    SELECT data_version, subject AS domain, split_part(line, chr(9), 1) AS token,
           last(split_part(line, chr(9), 2) ORDER BY file_name, line_no)::INT AS idx
    FROM stage_lines WHERE kind = 'word_map' AND regexp_full_match(line, '[^\t]+\t\d{{1,9}}') GROUP BY ALL
),
latest AS (
    SELECT data_version, domain, user_id, last(tokens ORDER BY file_name, line_no)[:46] AS tokens
    FROM sequences WHERE ok GROUP BY ALL
),
encoded AS (
    SELECT data_version, user_id, domain, list_resize(list(coalesce(idx, 2) ORDER BY position), 46, 0) AS idx,
           count(*)::INT AS size
    FROM (SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS position FROM latest)
    LEFT JOIN word_map USING (data_version, domain, token) GROUP BY data_version, user_id, domain
)
SELECT data_version, user_id, c.idx AS creative_id_idx, c.size AS creative_id_len, a.idx AS advertiser_id_idx,
       a.size AS advertiser_id_len, p.idx AS product_id_idx, p.size AS product_id_len
FROM encoded c JOIN encoded a USING (data_version, user_id) JOIN encoded p USING (data_version, user_id)
WHERE c.domain = 'creative_id' AND a.domain = 'advertiser_id' AND p.domain = 'product_id'
"""


def import_embedding_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored embedding files, index their tokens, and save the word map and vectors of each valid file."""
    entries = import_vector_lines(
        _read_stage_lines(spark, data_dir, "vectors"),
        new_folder(spark, "imported-vectors"),
    )
    return entries.select("file_name", "idx", "token", "vector", "accepted")


IMPORT_EMBEDDING_FILES_SQL = f"""
WITH entries AS (
    SELECT file_name, 2 + row_number() OVER (PARTITION BY file_name ORDER BY line_no)::INT AS idx, fields[1] AS token,
           len(fields) = 65 AND len([x FOR x IN fields[2:] IF {_FINITE_NUMBER}]) = 64 AS ok,
           if(ok, fields[2:], NULL)::FLOAT[] AS vector
    FROM (SELECT *, {_WHITE_SPACE_FIELDS} AS fields FROM stage_lines WHERE kind = 'vectors' AND line_no <> 1)
    UNION ALL SELECT file_name, unnest([0, 1, 2]), unnest(['<Dummy>', 'CLS', 'UNK']), true, NULL
    FROM (SELECT DISTINCT file_name FROM stage_lines WHERE kind = 'vectors')
)
SELECT file_name, idx, token, vector, bool_and(ok) OVER (PARTITION BY file_name) AS accepted FROM entries
"""


def record_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each model's parameters, counts and ensemble membership to a JSON run log, and read them back."""
    run_log = RunLog(spark, new_folder(spark, "run-log"))
    record_runs(
        run_log,
        *[
            read_table(spark, data_dir, name)
            for name in ("model_runs", "model_exports", "model_scores")
        ],
    )
    param_columns = ["learning_rate", "hidden_layers", "note"]
    id_columns = ["model_name", "target", "model_version", "vote_order"]
    return read_runs(run_log).select(
        *id_columns, *param_columns, "n_exported", "last_epoch"
    )


RECORD_MODEL_RUNS_SQL = """
SELECT model_name, target, model_version, vote_order,
       if(json_type(doc, '$.learning_rate') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), doc ->> 'learning_rate', NULL)::DOUBLE
           AS learning_rate,
       if(regexp_full_match(doc -> 'hidden_layers', '\\[[-0-9,]*\\]'), doc -> 'hidden_layers', NULL)::INT[]
           AS hidden_layers,
       if(json_type(doc, '$.note') = 'VARCHAR', doc ->> 'note', NULL) AS note,
       (SELECT count(DISTINCT user_id) FROM model_exports WHERE model_name = runs.model_name) AS n_exported,
       (SELECT max(epoch) FROM model_scores WHERE model_name = runs.model_name) AS last_epoch
FROM (SELECT *, try_cast(params AS JSON) AS doc FROM model_runs) runs
"""
