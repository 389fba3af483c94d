"""Bucketed table layouts for two recurring joins: clicks to ads, and a user's domains to each other.

Each table is shuffled once, on write. Later joins read matching buckets without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.defaults import AD_KEY, CLICK_CAP, MIN_COUNT, SEQUENCE_LENGTH, USER_KEY
from clickloom.functions.numbers import clip_upper
from clickloom.operators.cleaning import CLEAN_COLUMNS, fill_missing
from clickloom.operators.joins import (
    SALT_COLUMN,
    replicate_for_salts,
    salt_hot_keys,
    order_keys_for_sort,
    find_hot_keys,
)
from clickloom.operators.vocabulary import (
    encode_ads,
    build_vocabulary,
    encode_histories,
)
from clickloom.session import map_concurrently, get_shuffle_partitions
from clickloom.sources import files
from clickloom.sources.bucketed import read_bucket_count, read_bucketed, write_bucketed
from clickloom.sources.workspace import materialize, store, tidy_workspace

CLICK_BUCKET_COLUMNS = [*order_keys_for_sort(AD_KEY), SALT_COLUMN]
USER_BUCKET_COLUMNS = order_keys_for_sort(USER_KEY)


@dataclass(frozen=True)
class BucketedLog:
    """The click log and ads table, both bucketed by creative.

    To avoid skew, a hot creative's clicks are salted across several buckets and its ad row is replicated to each.
    """

    spark: SparkSession
    folder: str

    def write(
        self, clicks: DataFrame, ads: DataFrame, n_buckets: int | None = None
    ) -> None:
        """Write both tables, by default with one bucket per shuffle partition. Reads fail until the write completes."""
        n_buckets = n_buckets or get_shuffle_partitions(self.spark)
        self._mark(complete=False)
        with tidy_workspace(self.spark):
            hot_keys = store(
                find_hot_keys(clicks, AD_KEY, n_buckets), f"{self.folder}/hot_creatives"
            )
        write_bucketed(
            salt_hot_keys(clicks, hot_keys, AD_KEY),
            f"{self.folder}/clicks",
            CLICK_BUCKET_COLUMNS,
            n_buckets,
        )
        write_bucketed(
            self._copied(ads), f"{self.folder}/ads", CLICK_BUCKET_COLUMNS, n_buckets
        )
        self._mark(complete=True)

    def replace_ads(self, ads: DataFrame) -> None:
        """Overwrite the ads table without rewriting the clicks."""
        n_buckets = read_bucket_count(self.spark, self._path("clicks"))
        write_bucketed(
            self._copied(ads), self._path("ads"), CLICK_BUCKET_COLUMNS, n_buckets
        )

    def clicks(self) -> DataFrame:
        return self._read("clicks").drop(SALT_COLUMN)

    def ads(self) -> DataFrame:
        return self._read("ads").filter(col(SALT_COLUMN) == 0).drop(SALT_COLUMN)

    def enriched(self, click_cap: int = CLICK_CAP) -> DataFrame:
        """Return the same rows as ``enrich_clicks`` without shuffling either table."""
        matched = self._read("clicks").join(
            fill_missing(self._read("ads")), CLICK_BUCKET_COLUMNS
        )
        clipped = matched.withColumn(
            "click_times", clip_upper(col("click_times"), click_cap)
        )
        return clipped.select("cohort", *CLEAN_COLUMNS)

    def lookup(self, lookup_table: DataFrame, how: str = "inner") -> DataFrame:
        """Join the clicks to any table with one row per cohort and creative. Only that table is shuffled."""
        repartitioned = self._copied(lookup_table).repartition(
            read_bucket_count(self.spark, self._path("clicks")), *CLICK_BUCKET_COLUMNS
        )
        return (
            self._read("clicks")
            .join(repartitioned, CLICK_BUCKET_COLUMNS, how)
            .drop(SALT_COLUMN)
        )

    def _copied(self, df: DataFrame) -> DataFrame:
        return replicate_for_salts(
            df, self.spark.read.parquet(f"{self.folder}/hot_creatives"), AD_KEY
        )

    def _mark(self, complete: bool) -> None:
        files.write_json(
            self.spark, f"{self.folder}/state.json", {"complete": complete}
        )

    def _path(self, table_name: str) -> str:
        if not files.read_json(self.spark, f"{self.folder}/state.json")["complete"]:
            raise FileNotFoundError(
                f"the bucketed log in {self.folder} is half written"
            )
        return f"{self.folder}/{table_name}"

    def _read(self, table_name: str) -> DataFrame:
        return read_bucketed(self.spark, self._path(table_name))


@dataclass(frozen=True)
class BucketedDomainTables:
    """Encoded user sequences, stored as one table per domain, all bucketed identically by user.

    A domain can be added or re-encoded independently, and any subset of domains can be joined without a shuffle.
    """

    spark: SparkSession
    folder: str

    def write(
        self,
        click_log: BucketedLog,
        domains: Sequence[str],
        length: int = SEQUENCE_LENGTH,
        min_count: int = MIN_COUNT,
    ) -> None:
        """Encode each user's earliest clicks and write each domain's padded ``<domain>_idx`` and ``<domain>_len``."""
        bucket_counts = (
            read_bucket_count(self.spark, self._path(name))
            for name in files.list_names(self.spark, self.folder)
        )
        n_buckets = next(
            filter(None, bucket_counts), get_shuffle_partitions(self.spark)
        )
        with tidy_workspace(self.spark):
            vocabulary = build_vocabulary(
                click_log.clicks(), click_log.ads(), domains, min_count
            )
            indexed_clicks = click_log.lookup(
                encode_ads(click_log.ads(), vocabulary, domains)
            )
            users = materialize(
                encode_histories(indexed_clicks, domains, length), "encoded-users"
            )

            def write_domain(domain: str) -> None:
                domain_sequences = users.select(
                    *USER_KEY, f"{domain}_idx", col("seq_len").alias(f"{domain}_len")
                )
                write_bucketed(
                    domain_sequences, self._path(domain), USER_BUCKET_COLUMNS, n_buckets
                )

            map_concurrently(self.spark, write_domain, domains)

    def join(self, domains: Sequence[str]) -> DataFrame:
        """Inner-join the given domains' tables on the user key."""
        tables = [read_bucketed(self.spark, self._path(domain)) for domain in domains]
        joined = reduce(
            lambda left, right: left.join(right, USER_BUCKET_COLUMNS), tables
        )
        return joined.select(*USER_KEY, *joined.drop(*USER_KEY).columns)

    def _path(self, domain: str) -> str:
        return f"{self.folder}/{domain}"
