"""Build the clean click log from raw clicks and ads."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from clickloom.defaults import (
    AD_KEY,
    CLICK_CAP,
    DOMAINS,
    OPTIONAL_DOMAINS,
    SEED,
    USER_CAP,
    USER_KEY,
)
from clickloom.functions.numbers import clip_upper
from clickloom.operators.activity import activity_thresholds
from clickloom.operators.joins import lookup, lookup_and_materialize
from clickloom.operators.membership import split_by_keys
from clickloom.operators.sampling import cap_per_key
from clickloom.sources.workspace import materialize

CLEAN_COLUMNS = ("time", "user_id", "creative_id", "click_times", *DOMAINS[1:])


@dataclass(frozen=True)
class Caps:
    """Upper limits on rows per user and on ``click_times``."""

    user_cap: int = USER_CAP
    click_cap: int = CLICK_CAP


class CleaningResult(NamedTuple):
    """The clean ``clicks``, and raw, matched, clipped and kept row counts for all ``users``."""

    clicks: DataFrame
    users: DataFrame


def fill_missing(ads: DataFrame) -> DataFrame:
    """Fill null product and industry codes with 0, which downstream steps treat as a regular value."""
    return ads.fillna(0, list(OPTIONAL_DOMAINS))


def join_clicks_to_ads(
    clicks: DataFrame, ads: DataFrame, domains: Sequence[str] = DOMAINS
) -> DataFrame:
    """Add the ad's ``domains`` to each click, dropping clicks with no matching ad in their cohort."""
    attributes = [domain for domain in domains if domain not in AD_KEY]
    return lookup(
        clicks, fill_missing(ads).select(*AD_KEY, *attributes), AD_KEY, hashed=True
    )


def enrich_clicks(
    clicks: DataFrame, ads: DataFrame, click_cap: int = CLICK_CAP
) -> DataFrame:
    """Apply the row-level cleaning steps: join to ads, fill nulls and clip ``click_times``."""
    clipped = join_clicks_to_ads(clicks, ads).withColumn(
        "click_times", clip_upper(col("click_times"), click_cap)
    )
    return clipped.select("cohort", *CLEAN_COLUMNS)


def clean_clicks(
    clicks: DataFrame, ads: DataFrame, caps: Caps = Caps(), seed: int = SEED
) -> CleaningResult:
    """Enrich the clicks, then randomly downsample each user to at most ``user_cap`` rows.

    The log is shuffled at most once for the ad join. Sampling shuffles only the clicks of the few users over the cap.
    """
    ad_attributes = fill_missing(ads).select(
        *AD_KEY, *DOMAINS[1:], lit(True).alias("matched")
    )
    joined = lookup_and_materialize(clicks, ad_attributes, AD_KEY, "left")
    user_counts = joined.groupBy(*USER_KEY).agg(
        count("*").alias("n_raw"),
        count("matched").alias("n_matched"),
        count_if(col("matched") & (col("click_times") > caps.click_cap)).alias(
            "n_clipped"
        ),
        clip_upper(count("matched"), caps.user_cap).alias("n_kept"),
    )
    users = materialize(user_counts, "user-counts")

    clipped = joined.filter("matched").withColumn(
        "click_times", clip_upper(col("click_times"), caps.click_cap)
    )
    over_cap, within_cap = split_by_keys(
        clipped.select("cohort", *CLEAN_COLUMNS),
        users.filter("n_kept < n_matched"),
        USER_KEY,
    )
    return CleaningResult(
        within_cap.unionByName(cap_per_key(over_cap, USER_KEY, caps.user_cap, seed)),
        users,
    )


def derive_caps(clicks: DataFrame, cohort: str, permille: int = 990) -> Caps:
    """Derive the caps from a quantile of one cohort's raw clicks, rounded down. Use the defaults if there is no data."""
    measure_to_cap = {"user_record": "user_cap", "click_times": "click_cap"}
    thresholds = activity_thresholds(
        clicks.filter(col("cohort") == cohort), [permille], list(measure_to_cap)
    )
    return Caps(
        **{
            measure_to_cap[row.measure]: math.floor(row.value)
            for row in thresholds.collect()
        }
    )


def summarise_cleaning(users: DataFrame) -> DataFrame:
    """Aggregate ``CleaningResult.users`` into one row of totals: rows read, matched and kept, and remaining users."""
    totals = users.agg(
        F.sum("n_raw").alias("rows_read"),
        F.sum("n_matched").alias("rows_matched"),
        F.sum("n_kept").alias("rows_kept"),
        count_if(col("n_kept") > 0).alias("users"),
    )
    return totals.fillna(0)
