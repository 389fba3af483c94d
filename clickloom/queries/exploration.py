"""Exploratory queries on the raw data: table sizes, distributions, activity and cohort overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from clickloom.defaults import COHORTS, DOMAINS, MISSING, TRAIN
from clickloom.operators import activity, cohorts, profiling, sketches
from clickloom.operators.cleaning import join_clicks_to_ads
from clickloom.operators.distributions import class_distribution, unpivot_targets
from clickloom.plans.exploration import explore_cohort, read_exploration_report
from clickloom.plans.reach import ReachStore
from clickloom.queries.sql_parts import (
    AD_COLUMNS,
    ADS_CTE,
    CLICK_LINES_CTE,
    MATCHED_CLICKS_CTE,
    rounded_rate_sql,
)
from clickloom.session import map_concurrently
from clickloom.sources.click_files import read_click_lines
from clickloom.sources.tables import read_ads, read_clicks, read_labels
from clickloom.sources.workspace import new_folder


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "click_log": read_clicks(spark, data_dir),
        "ad_catalog": read_ads(spark, data_dir),
        "user_labels": read_labels(spark, data_dir).withColumn("cohort", lit(TRAIN)),
    }


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each cohort's raw tables, as a sanity check on incoming data."""
    return profiling.get_table_shapes(_read_raw_tables(spark, data_dir))


TABLE_SHAPES_SQL = """
SELECT cohort, 'click_log' AS table_name, count(*) AS n_rows, 4 AS n_columns FROM click_log GROUP BY cohort
UNION ALL SELECT cohort, 'ad_catalog', count(*), 6 FROM ad_catalog GROUP BY cohort
UNION ALL SELECT 'train', 'user_labels', count(*), 3 FROM user_labels HAVING count(*) > 0
"""


def profile_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: row, null and distinct counts, mean, stddev, min, max and exact quartiles."""
    return profiling.describe_columns(_read_raw_tables(spark, data_dir))


PROFILE_COHORTS_SQL = f"""
WITH {ADS_CTE},
cells AS (
    SELECT cohort, 'click_log' AS table_name, column_name, value
    FROM click_log UNPIVOT INCLUDE NULLS (value FOR column_name IN (time, user_id, creative_id, click_times))
    UNION ALL SELECT cohort, 'ad_catalog', column_name, value
    FROM ads UNPIVOT INCLUDE NULLS (value FOR column_name IN ({AD_COLUMNS}))
    UNION ALL SELECT 'train', 'user_labels', column_name, value
    FROM user_labels UNPIVOT INCLUDE NULLS (value FOR column_name IN (user_id, age, gender))
)
SELECT cohort, table_name, column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing,
       count(DISTINCT value) + (n_missing > 0)::INT AS n_distinct, avg(value) AS mean,
       stddev_samp(value - lowest) AS stddev, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM (SELECT *, min(value) OVER (PARTITION BY cohort, table_name, column_name) AS lowest FROM cells)
GROUP BY cohort, table_name, column_name
"""


def preview_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five clicks of each cohort, ordered by all columns."""
    return profiling.preview(read_clicks(spark, data_dir))


PREVIEW_CLICKS_SQL = """
SELECT cohort,
       row_number() OVER (PARTITION BY cohort ORDER BY time, user_id, creative_id, click_times NULLS FIRST)::INT
           AS place,
       time, user_id, creative_id, click_times
FROM click_log QUALIFY place <= 5
"""


def click_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per day and per ``click_times`` value, to show traffic over time and outliers."""
    return profiling.value_counts(read_clicks(spark, data_dir), ["time", "click_times"])


CLICK_VALUE_COUNTS_SQL = """
SELECT cohort, column_name, value, count(*) AS n_rows
FROM click_log UNPIVOT (value FOR column_name IN (time, click_times)) GROUP BY ALL
"""


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of age and gender labels, including invalid ones. Class priors are derived from it."""
    return class_distribution(unpivot_targets(read_labels(spark, data_dir)), ["target"])


LABEL_DISTRIBUTION_SQL = f"""
WITH counts AS (
    SELECT target, label, count(*) AS n_users, sum(count(*)) OVER (PARTITION BY target) AS total
    FROM user_labels UNPIVOT (label FOR target IN (age, gender)) GROUP BY target, label
)
SELECT target, label, n_users, {rounded_rate_sql("n_users", "total")} AS rate FROM counts
"""


def missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing-value rates of ``product_id`` and ``industry``, at ad level and at click level."""
    return profiling.missing_rates(
        read_clicks(spark, data_dir), read_ads(spark, data_dir)
    )


MISSING_RATES_SQL = f"""
WITH {ADS_CTE},
flags AS (
    SELECT cohort, 'ad' AS level, product_id IS NULL AS product_id, industry IS NULL AS industry FROM ads
    UNION ALL SELECT cohort, 'click', ad_id IS NOT NULL AND product_id IS NULL, ad_id IS NOT NULL AND industry IS NULL
    FROM click_log LEFT JOIN ads USING (cohort, creative_id)
)
SELECT cohort, level, column_name, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing,
       n_missing / n_rows AS rate
FROM flags UNPIVOT (missing FOR column_name IN (product_id, industry)) GROUP BY cohort, level, column_name
"""

_ACTIVITY = """
activity AS (
    SELECT cohort, key_name, key_value, count(*) AS n_rows
    FROM click_log UNPIVOT (key_value FOR key_name IN (user_id, creative_id)) GROUP BY ALL
)"""


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count click rows per user and per creative."""
    return activity.activity_counts(read_clicks(spark, data_dir))


ACTIVITY_COUNTS_SQL = f"WITH {_ACTIVITY} SELECT * FROM activity"


def activity_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of rows per user, rows per creative and ``click_times``, used to choose caps."""
    return activity.activity_thresholds(read_clicks(spark, data_dir))


ACTIVITY_THRESHOLDS_SQL = f"""
WITH {_ACTIVITY},
measures AS (
    SELECT cohort, replace(key_name, '_id', '_record') AS measure, n_rows AS value FROM activity
    UNION ALL SELECT cohort, 'click_times', click_times FROM click_log WHERE click_times IS NOT NULL
)
SELECT cohort, measure, unnest([10, 100, 300, 500, 800, 900, 950, 990, 999]) AS permille,
       unnest(quantile_cont(value, [0.01, 0.1, 0.3, 0.5, 0.8, 0.9, 0.95, 0.99, 0.999])) AS value
FROM measures GROUP BY cohort, measure
"""


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of row counts per user and per creative, excluding the long tail."""
    return activity.activity_histogram(read_clicks(spark, data_dir))


ACTIVITY_HISTOGRAM_SQL = f"""
WITH {_ACTIVITY}
SELECT cohort, key_name, n_rows, count(*) AS n_keys FROM activity
WHERE n_rows <= CASE WHEN key_name = 'creative_id' THEN 140 WHEN cohort = 'train' THEN 156 ELSE 291 END GROUP BY ALL
"""


def truncation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of users not truncated and of clicks retained at each candidate sequence length."""
    return activity.truncation_coverage(read_clicks(spark, data_dir))


TRUNCATION_COVERAGE_SQL = f"""
WITH {_ACTIVITY}
SELECT cohort, max_len, count(*) AS n_users, avg((n_rows <= max_len)::INT) AS user_share,
       sum(least(n_rows, max_len)) / sum(n_rows) AS click_share
FROM (SELECT *, unnest([46, 90, 100, 156]) AS max_len FROM activity WHERE key_name = 'user_id') GROUP BY ALL
"""


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metrics above with one click scan per cohort, and return them as a single long-format table."""
    output_dir = new_folder(spark, "exploration")
    map_concurrently(
        spark,
        lambda cohort: explore_cohort(spark, data_dir, output_dir, cohort),
        COHORTS,
    )
    return read_exploration_report(spark, output_dir)


EXPLORATION_REPORT_SQL = f"""
SELECT cohort, table_name, column_name, metric, value::DOUBLE AS value FROM ({PROFILE_COHORTS_SQL})
UNPIVOT (value FOR metric IN (n_rows, n_missing, n_distinct, mean, stddev, min_value, p25, p50, p75, max_value))
UNION ALL SELECT 'train', 'user_labels', target, 'users_' || label, n_users FROM ({LABEL_DISTRIBUTION_SQL})
UNION ALL SELECT 'train', 'user_labels', target, 'rate_' || label, rate FROM ({LABEL_DISTRIBUTION_SQL})
UNION ALL SELECT cohort, if(level = 'ad', 'ad_catalog', 'click_log'), column_name, 'missing_rate', rate
FROM ({MISSING_RATES_SQL})
UNION ALL SELECT cohort, 'click_log', column_name, 'rows_at_' || value, n_rows FROM ({CLICK_VALUE_COUNTS_SQL})
UNION ALL SELECT cohort, 'click_log', measure, 'permille_' || permille, value FROM ({ACTIVITY_THRESHOLDS_SQL})
UNION ALL SELECT cohort, 'click_log', replace(key_name, '_id', '_record'), 'keys_with_' || n_rows, n_keys
FROM ({ACTIVITY_HISTOGRAM_SQL})
UNION ALL SELECT cohort, 'click_log', 'user_record', 'users_within_' || max_len, user_share
FROM ({TRUNCATION_COVERAGE_SQL})
"""


def top_active_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most active users and creatives of each cohort, to help spot bot traffic."""
    return activity.top_keys(read_clicks(spark, data_dir))


TOP_ACTIVE_KEYS_SQL = f"""
WITH {_ACTIVITY}
SELECT cohort, key_name,
       row_number() OVER (PARTITION BY cohort, key_name ORDER BY n_rows DESC, key_value)::INT AS place,
       key_value, n_rows
FROM activity QUALIFY place <= 5
"""


def labelled_click_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every click with the user's row count and labels and the ad's attributes, for ad hoc analysis."""
    clicks = read_clicks(spark, data_dir)
    ads = read_ads(spark, data_dir)
    return profiling.join_clicks_with_labels_and_ads(
        clicks, read_labels(spark, data_dir), ads
    )


LABELLED_CLICK_VIEW_SQL = f"""
WITH {ADS_CTE}
SELECT cohort, time, user_id, creative_id, click_times, count(*) OVER (PARTITION BY cohort, user_id) AS user_record,
       age, gender, ad_id IS NOT NULL AS ad_matched, ad_id, product_id, product_category, advertiser_id, industry
FROM click_log LEFT JOIN user_labels USING (user_id) LEFT JOIN ads USING (cohort, creative_id)
"""


def audience_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age and gender distribution of each advertiser's train audience, alongside the class priors."""
    clicks = read_clicks(spark, data_dir, [TRAIN])
    ads = read_ads(spark, data_dir, [TRAIN])
    return profiling.audience_class_distribution(
        clicks, ads, read_labels(spark, data_dir)
    )


AUDIENCE_MIX_SQL = f"""
WITH {MATCHED_CLICKS_CTE},
valid AS (
    SELECT *, count(*) OVER (PARTITION BY target, label) / count(*) OVER (PARTITION BY target) AS prior_rate
    FROM user_labels UNPIVOT (label FOR target IN (age, gender)) WHERE label BETWEEN 1 AND if(target = 'age', 10, 2)
)
SELECT advertiser_id, target, label, count(*) AS n_users,
       count(*) / sum(count(*)) OVER (PARTITION BY advertiser_id, target) AS rate, prior_rate
FROM (SELECT DISTINCT advertiser_id, user_id FROM matched WHERE cohort = 'train') JOIN valid USING (user_id)
GROUP BY advertiser_id, target, label, prior_rate
"""

_SHARED = f"""{ADS_CTE},
cells AS (
    SELECT cohort, creative, column_name, coalesce(value::VARCHAR, '\\N') AS value
    FROM (SELECT *, creative_id AS creative FROM ads) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({AD_COLUMNS}))
),
shared AS (
    SELECT column_name, value FROM cells WHERE cohort = 'train'
    INTERSECT SELECT column_name, value FROM cells WHERE cohort = 'test'
)"""


def shared_ad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad column's values that appear in both cohorts, as strings, with nulls replaced by ``MISSING``."""
    shared = cohorts.find_shared_values(read_ads(spark, data_dir))
    return shared.withColumn(
        "value", coalesce(col("value").cast("string"), lit(MISSING))
    )


SHARED_AD_VALUES_SQL = f"WITH {_SHARED} SELECT * FROM shared"


def compare_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ad overlap between the cohorts, which indicates whether a model trained on one transfers to the other."""
    return cohorts.compare_cohorts(
        read_clicks(spark, data_dir), read_ads(spark, data_dir)
    )


COMPARE_COHORTS_SQL = f"""
WITH {_SHARED},
covered AS (
    SELECT cells.cohort, column_name FROM cells JOIN shared USING (column_name, value)
    JOIN click_log ON click_log.cohort = cells.cohort AND creative_id = creative
)
SELECT name AS column_name,
       (SELECT count(DISTINCT value) FROM cells WHERE column_name = name AND cohort = 'train') AS train_values,
       (SELECT count(DISTINCT value) FROM cells WHERE column_name = name AND cohort = 'test') AS test_values,
       (SELECT count(*) FROM shared WHERE column_name = name) AS shared_values,
       (SELECT count(*) FROM shared WHERE column_name = name)
           / (SELECT nullif(count(DISTINCT value), 0) FROM cells WHERE column_name = name AND cohort = 'train')
           AS train_ratio,
       (SELECT count(*) FROM shared WHERE column_name = name)
           / (SELECT nullif(count(DISTINCT value), 0) FROM cells WHERE column_name = name AND cohort = 'test')
           AS test_ratio,
       (SELECT count(*) FROM covered WHERE column_name = name AND cohort = 'train')
           / (SELECT nullif(count(*), 0) FROM click_log WHERE cohort = 'train') AS train_coverage,
       (SELECT count(*) FROM covered WHERE column_name = name AND cohort = 'test')
           / (SELECT nullif(count(*), 0) FROM click_log WHERE cohort = 'test') AS test_coverage
FROM (SELECT unnest(string_split('{AD_COLUMNS}', ', ')) AS name)
"""


def clicks_on_shared_creatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks on creatives that appear in both cohorts' ad catalogs."""
    return cohorts.filter_clicks_on_shared_creatives(
        read_clicks(spark, data_dir), read_ads(spark, data_dir)
    )


CLICKS_ON_SHARED_CREATIVES_SQL = """
SELECT cohort, time, user_id, creative_id, click_times FROM click_log
WHERE creative_id IN (SELECT creative_id FROM ad_catalog GROUP BY creative_id HAVING count(DISTINCT cohort) = 2)
"""


def clicks_on_shared_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks, with ``product_id``, on products in both cohorts' ad catalogs. The match is null-safe."""
    return cohorts.filter_clicks_by_overlap(
        read_clicks(spark, data_dir), read_ads(spark, data_dir), "product_id"
    )


CLICKS_ON_SHARED_PRODUCTS_SQL = f"""
WITH {ADS_CTE},
shared AS (SELECT product_id AS value FROM ads GROUP BY value HAVING count(DISTINCT cohort) = 2)
SELECT cohort, time, user_id, creative_id, click_times, product_id
FROM click_log JOIN ads USING (cohort, creative_id) JOIN shared ON value IS NOT DISTINCT FROM product_id
"""


def clicks_on_unshared_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks, with ``ad_id``, on ads absent from the other cohort, which provides no signal for them."""
    return cohorts.filter_clicks_by_overlap(
        read_clicks(spark, data_dir), read_ads(spark, data_dir), "ad_id", shared=False
    )


CLICKS_ON_UNSHARED_ADS_SQL = """
SELECT cohort, time, user_id, creative_id, click_times, ad_id FROM click_log JOIN ad_catalog USING (cohort, creative_id)
WHERE ad_id IN (SELECT ad_id FROM ad_catalog GROUP BY ad_id HAVING count(DISTINCT cohort) = 1)
"""


def reach_by_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users and ad values, per cohort and shared, over rolling 1-, 7- and 28-day and to-date windows.

    Loads the click log and then the delivered click files into a store of daily bitmaps, and queries only that store.
    """
    store = ReachStore(spark, new_folder(spark, "reach"))
    ads = read_ads(spark, data_dir)
    store.add(read_clicks(spark, data_dir), ads)
    store.add_delivery(read_click_lines(spark, data_dir), ads)
    return store.rolling()


REACH_BY_DAY_RANGE_SQL = f"""
WITH {ADS_CTE}, {CLICK_LINES_CTE},
clicks AS (
    SELECT cohort, time, user_id, creative_id FROM click_log
    UNION SELECT cohort, time, user_id, creative_id FROM parsed WHERE status = 'ok'
),
cells AS (
    SELECT DISTINCT * FROM (FROM clicks JOIN ads USING (cohort, creative_id))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (user_id, {AD_COLUMNS}))
),
ranges AS (
    SELECT last_day, unnest(['day', 'week', 'four_weeks', 'to_date']) AS span, unnest([1, 7, 28, 2 ** 32]) AS n_days
    FROM (SELECT DISTINCT time AS last_day FROM cells)
),
seen AS (
    SELECT column_name, last_day, span, bool_or(cohort = 'train') AS train, bool_or(cohort = 'test') AS test
    FROM ranges JOIN cells ON time > last_day - n_days AND time <= last_day GROUP BY column_name, last_day, span, value
)
SELECT column_name, last_day, span, count(*) FILTER (train) AS train_values, count(*) FILTER (test) AS test_values,
       count(*) FILTER (train AND test) AS shared_values
FROM seen GROUP BY ALL
"""


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and ad values in each cohort's matched clicks, to within 5%."""
    ads = sketches.fill_missing_with_sentinel(read_ads(spark, data_dir))
    return sketches.approx_cardinality(
        join_clicks_to_ads(read_clicks(spark, data_dir), ads), ["user_id", *DOMAINS]
    )


def approx_activity_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the activity percentiles without a sort, with a rank error of at most 0.05%."""
    return sketches.approx_activity_thresholds(read_clicks(spark, data_dir))


def approx_cohort_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the per-cohort and shared distinct counts of each ad column in a single scan, to within 5%."""
    return sketches.approx_cohort_overlap(
        sketches.fill_missing_with_sentinel(read_ads(spark, data_dir))
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in a single scan: users and creatives with more than 0.2% of a cohort's rows."""
    return sketches.approx_heavy_keys(read_clicks(spark, data_dir))
