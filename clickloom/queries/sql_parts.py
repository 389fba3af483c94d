"""Common table expressions (CTEs) shared by the SQL statements of several queries."""

ADS_CTE = """
ads AS (
    SELECT cohort, creative_id, ad_id,
           CASE WHEN regexp_full_match(product_id, '[0-9]{1,18}') THEN product_id::BIGINT END AS product_id,
           product_category, advertiser_id,
           CASE WHEN regexp_full_match(industry, '[0-9]{1,18}') THEN industry::BIGINT END AS industry
    FROM ad_catalog
)"""

MATCHED_CLICKS_CTE = f"""{ADS_CTE},
matched AS (
    SELECT cohort, time, user_id, creative_id, click_times, ad_id, coalesce(product_id, 0) AS product_id,
           product_category, advertiser_id, coalesce(industry, 0) AS industry,
           row_number() OVER (PARTITION BY cohort, user_id ORDER BY time, creative_id, click_times NULLS FIRST)
               AS position
    FROM click_log JOIN ads USING (cohort, creative_id)
)"""

AD_COLUMNS = "creative_id, ad_id, product_id, product_category, advertiser_id, industry"

VOCABULARY_CTE = f"""{MATCHED_CLICKS_CTE},
tokens AS (
    SELECT cohort, user_id, position, domain, domain || '_' || value AS token
    FROM matched UNPIVOT (value FOR domain IN ({AD_COLUMNS}))
),
vocabulary AS (
    SELECT domain, token, (2 + row_number() OVER (PARTITION BY domain ORDER BY count(*) DESC, token))::INT AS idx,
           count(*) AS n
    FROM tokens GROUP BY domain, token HAVING count(*) >= 5
)"""

CLICK_LINES_CTE = r"""
lines AS (SELECT DISTINCT *, string_split(regexp_replace(line, '\r$', ''), ',') AS fields FROM click_lines),
headers AS (
    SELECT file_name, fields AS header FROM lines
    WHERE line_no = 1 AND list_sort(fields) = ['click_times', 'creative_id', 'time', 'user_id']
),
judged AS (
    SELECT *, [fields[list_position(header, x)] FOR x IN ['time', 'user_id', 'creative_id', 'click_times']] AS click,
           CASE WHEN header IS NULL THEN 'bad_header' WHEN len(fields) <> 4 THEN 'bad_width'
                WHEN regexp_full_match(array_to_string(click, ','), '\d{1,9},\d{1,18},\d{1,18},(\d{1,9}|\\N)') THEN 'ok'
                ELSE 'bad_value' END AS status
    FROM lines LEFT JOIN headers USING (file_name) WHERE header IS NULL OR line_no <> 1
),
parsed AS (
    SELECT file_name, line_no, cohort, status, good[1]::INT AS time, good[2]::BIGINT AS user_id,
           good[3]::BIGINT AS creative_id, try_cast(good[4] AS INT) AS click_times
    FROM (SELECT *, if(status = 'ok', click, NULL) AS good FROM judged)
)"""

VALID_VECTORS_CTE = """
usable_vectors AS (
    SELECT * FROM token_vectors WHERE len(vector) = 64 AND len([x FOR x IN vector IF isfinite(x)]) = 64
)"""

VALID_SCORES_CTE = """
usable AS (
    SELECT s.*, target, vote_order, list_position(logits, list_max(logits))::INT AS predicted,
           [x::DOUBLE - list_max(logits)::DOUBLE FOR x IN logits] AS shifted,
           list_sum([exp(x) FOR x IN shifted]) AS total,
           [exp(x) / total FOR x IN shifted] AS prob,
           CASE WHEN target = 'age' AND age BETWEEN 1 AND 10 THEN age
                WHEN target = 'gender' AND gender BETWEEN 1 AND 2 THEN gender END AS label
    FROM (SELECT DISTINCT * FROM model_scores) s
    JOIN model_runs USING (model_name) LEFT JOIN user_labels USING (user_id)
    WHERE len(logits) = if(target = 'age', 10, 2) AND len([x FOR x IN logits IF isfinite(x)]) = len(logits)
),
labelled AS (SELECT *, ln(total) - shifted[label] AS loss FROM usable WHERE label IS NOT NULL),
finished AS (SELECT * FROM labelled QUALIFY epoch = max(epoch) OVER (PARTITION BY model_name))"""

MAJORITY_VOTE_CTE = """
members AS (
    SELECT target, model_name, row_number() OVER (PARTITION BY target ORDER BY vote_order, model_name) AS seat
    FROM model_runs WHERE vote_order IS NOT NULL
),
exports AS (SELECT DISTINCT * FROM model_exports),
ballots AS (
    SELECT target, user_id, seat, predicted, count(predicted) OVER (PARTITION BY target, user_id, predicted) AS freq
    FROM (SELECT target, user_id FROM exports JOIN members USING (model_name) WHERE seat = 1)
    JOIN members USING (target) LEFT JOIN exports USING (model_name, user_id)
),
voted AS (
    SELECT target, user_id, list(predicted ORDER BY seat) AS votes, count(predicted)::INT AS n_votes,
           first(predicted ORDER BY freq DESC, seat) AS predicted, max(freq)::INT AS max_freq
    FROM ballots GROUP BY target, user_id
)"""


def rounded_rate_sql(count: str, total: str) -> str:
    """Return SQL that rounds the exact ratio ``count / total`` to four decimals, half to even."""
    quotient = f"({count} * 10000 // {total})"
    twice_remainder = f"({count} * 10000 % {total} * 2)"
    return f"({quotient} + CASE sign({twice_remainder} - {total}) WHEN 1 THEN 1 WHEN 0 THEN {quotient} % 2 ELSE 0 END) / 10000"
