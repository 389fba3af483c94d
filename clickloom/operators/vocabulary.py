"""Vocabulary construction and sequence encoding.

A vocabulary grows with the number of ads, so it is joined as a table and never collected into a dict.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from clickloom.defaults import (
    AD_KEY,
    MIN_COUNT,
    RESERVED_TOKENS,
    SEQUENCE_LENGTH,
    UNKNOWN_INDEX,
    USER_KEY,
)
from clickloom.functions.arrays import pad, prepend_cls
from clickloom.functions.text import to_token, token_value
from clickloom.operators.activity import count_rows_per_key
from clickloom.operators.blocks import BLOCK, PACKED, partition_into_blocks
from clickloom.operators.cleaning import fill_missing
from clickloom.operators.joins import lookup
from clickloom.operators.ranking import number_rows
from clickloom.operators.sequences import collect_steps, get_earliest_clicks
from clickloom.session import fits_broadcast
from clickloom.sources.workspace import materialize

LAST_RESERVED_INDEX = len(RESERVED_TOKENS) - 1
# Limits the block size, since each task sorts its block's encoded steps by user.
TOKENS_PER_BLOCK = 3_000_000
# Approximate in-memory size of one word map entry (domain, token and index).
ENTRY_TEXT_BYTES = 128


def count_click_tokens(
    clicks: DataFrame, ads: DataFrame, domains: Sequence[str]
) -> DataFrame:
    """Count matched clicks per ``domain`` and ``token`` as ``n``. Clicks are pre-aggregated per ad before the join."""
    ad_counts = count_rows_per_key(clicks, "creative_id", "n").join(
        fill_missing(ads), list(AD_KEY)
    )
    counts = (
        ad_counts.unpivot("n", list(domains), "domain", "value")
        .groupBy("domain", "value")
        .agg(F.sum("n").alias("n"))
    )
    return counts.select(
        "domain", to_token(col("domain"), col("value")).alias("token"), "n"
    )


def corpus_token_counts(corpus: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count each token in the ``tokens`` arrays per group: ``n`` occurrences, and ``n_lines`` rows that contain it."""
    # In a sorted array, a token's first occurrence is the element that differs from the previous one.
    sorted_corpus = corpus.select(*group_cols, sort_array("tokens").alias("tokens"))
    exploded = sorted_corpus.select("*", posexplode("tokens").alias("place", "token"))
    is_first = ~get("tokens", col("place") - 1).eqNullSafe(col("token"))
    return exploded.groupBy(*group_cols, "token").agg(
        count("*").alias("n"), count_if(is_first).alias("n_lines")
    )


def index_tokens(counts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Assign each domain's frequent tokens an ``idx`` after the reserved ones, by descending count and then token."""
    ranked = number_rows(
        counts.filter(col("n") >= min_count), ["domain"], [desc("n"), "token"]
    )
    idx = (col("position") + LAST_RESERVED_INDEX).cast("int")
    return ranked.select(
        "domain", "token", idx.alias("idx"), *counts.drop("domain", "token").columns
    )


def build_reserved_entries(groups: DataFrame) -> DataFrame:
    """Return the reserved ``idx`` and ``token`` pairs for each row of ``groups``."""
    return groups.select(
        "*", posexplode(lit(list(RESERVED_TOKENS))).alias("idx", "token")
    )


def add_reserved_entries(
    indexed_tokens: DataFrame, domains: Sequence[str]
) -> DataFrame:
    """Add each domain's reserved entries; their other columns are null."""
    domain_names = indexed_tokens.sparkSession.tvf.explode(lit(list(domains))).toDF(
        "domain"
    )
    return indexed_tokens.unionByName(
        build_reserved_entries(domain_names), allowMissingColumns=True
    )


def build_vocabulary(
    clicks: DataFrame,
    ads: DataFrame,
    domains: Sequence[str],
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Build each domain's vocabulary from all matched clicks, with columns domain, token, idx and n."""
    return add_reserved_entries(
        index_tokens(count_click_tokens(clicks, ads, domains), min_count), domains
    )


def _join_token_column_to_ads(
    ads: DataFrame, tokens: DataFrame, column: str, domains: Sequence[str]
) -> DataFrame:
    """Look up ``column`` in ``tokens`` for each ad and domain, as ``<domain>_<column>``; null if there is no match.

    Resolving this on the ads table means the click log is joined once instead of once per domain.
    """
    filled_ads = enriched_ads = fill_missing(ads)
    for domain in domains:
        domain_tokens = tokens.filter(col("domain") == domain).select(
            token_value(domain, col("token")).alias(domain),
            col(column).alias(f"{domain}_{column}"),
        )
        enriched_ads = lookup(
            enriched_ads, domain_tokens, [domain], "left", probe=filled_ads
        )
    return materialize(
        enriched_ads.select(*AD_KEY, *[f"{domain}_{column}" for domain in domains]),
        "described-ads",
    )


def encode_clicks(
    clicks: DataFrame,
    ads: DataFrame,
    vocabulary: DataFrame,
    domains: Sequence[str],
    length: int = SEQUENCE_LENGTH,
    with_cls: bool = False,
) -> DataFrame:
    """Encode each user's earliest clicks as ``<domain>_idx`` arrays padded to ``length``, along with ``seq_len``.

    A leading CLS token occupies one position and counts towards ``seq_len``.
    """
    indexed_clicks = lookup(
        clicks, encode_ads(ads, vocabulary, domains), AD_KEY, hashed=True
    )
    return encode_histories(indexed_clicks, domains, length, with_cls)


def index_columns(domains: Sequence[str]) -> list[str]:
    return [f"{domain}_idx" for domain in domains]


def encode_ads(
    ads: DataFrame, vocabulary: DataFrame, domains: Sequence[str]
) -> DataFrame:
    """Return each ad's ``<domain>_idx``. Out-of-vocabulary tokens get the index of the unknown token."""
    return _join_token_column_to_ads(ads, vocabulary, "idx", domains).fillna(
        UNKNOWN_INDEX, index_columns(domains)
    )


def encode_histories(
    indexed_clicks: DataFrame,
    domains: Sequence[str],
    length: int,
    with_cls: bool = False,
) -> DataFrame:
    """Like ``encode_clicks``, but for clicks already joined to the output of ``encode_ads``."""
    users = collect_steps(
        get_earliest_clicks(indexed_clicks, length - with_cls), index_columns(domains)
    )
    return pad_indexes(users, domains, length, with_cls).select(
        *USER_KEY, *index_columns(domains), "seq_len"
    )


def pad_indexes(
    users: DataFrame, domains: Sequence[str], length: int, with_cls: bool = False
) -> DataFrame:
    """Pad every ``<domain>_idx`` to ``length``, optionally prepending CLS first, and set ``seq_len``."""
    columns = {
        name: prepend_cls(col(name)) if with_cls else col(name)
        for name in index_columns(domains)
    }
    padded = {name: pad(indexes, length) for name, indexes in columns.items()}
    return users.withColumns(
        {**padded, "seq_len": size(index_columns(domains)[0]) + int(with_cls)}
    )


def encode_token_sequences(
    sequences: DataFrame,
    word_map: DataFrame,
    scope_cols: Sequence[str],
    domains: Sequence[str],
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Encode and pad sequences stored per domain, and pivot each user's domains into columns.

    ``sequences`` has one ``tokens`` array per ``scope_cols``, domain and user; ``word_map`` has one ``idx``
    per ``scope_cols``, domain and token. Users missing any domain are dropped.

    A word map too large to broadcast is shuffled to user blocks, so sequences are shuffled only once, as whole arrays.
    """

    def explode_tokens(df: DataFrame) -> DataFrame:
        return df.select("*", posexplode("tokens").alias("position", "token")).drop(
            "tokens"
        )

    join_key = [*scope_cols, "domain", "token"]
    group_cols = ["user_id", *scope_cols]
    truncated = sequences.filter(col("domain").isin(*domains)).select(
        *group_cols, "domain", F.slice("tokens", 1, length).alias("tokens")
    )
    if fits_broadcast(word_map):
        encoded = lookup(explode_tokens(truncated), word_map, join_key, "left")
    else:
        packed = truncated.withColumn(PACKED, arrays_zip(col("tokens").alias("token")))
        entries = word_map.select(*join_key, "idx")
        blocks = partition_into_blocks(
            packed,
            group_cols,
            {tuple(join_key): entries},
            ENTRY_TEXT_BYTES,
            rows_per_block=TOKENS_PER_BLOCK,
        )
        encoded = blocks.lookup(
            explode_tokens(blocks.placed(blocks.dealt.drop(PACKED))),
            entries,
            blocks.requests(join_key),
        )
        group_cols = [*group_cols, BLOCK]
    domain_steps = {
        domain: when(col("domain") == domain, struct("position", "idx"))
        for domain in domains
    }
    users = (
        encoded.fillna(UNKNOWN_INDEX, ["idx"])
        .groupBy(*group_cols)
        .agg(
            *[
                sort_array(collect_list(step))["idx"].alias(domain)
                for domain, step in domain_steps.items()
            ]
        )
    )
    columns = []
    for domain in domains:
        users = users.filter(size(domain) > 0)
        columns += [
            pad(col(domain), length).alias(f"{domain}_idx"),
            size(domain).alias(f"{domain}_len"),
        ]
    return users.select(*scope_cols, "user_id", *columns)


def unknown_token_rates(
    clicks: DataFrame,
    ads: DataFrame,
    domains: Sequence[str],
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Report per cohort and domain the clicks that ``min_count`` maps to UNK, and the users with only such clicks."""
    frequent_tokens = materialize(
        count_click_tokens(clicks, ads, domains).filter(col("n") >= min_count),
        "frequent-tokens",
    )
    user_counts = (
        lookup(
            clicks,
            _join_token_column_to_ads(
                ads, frequent_tokens.withColumn("known", lit(True)), "known", domains
            ),
            AD_KEY,
        )
        .groupBy(*USER_KEY)
        .agg(
            count("*").alias("n"),
            *[count(f"{domain}_known").alias(domain) for domain in domains],
        )
    )
    n_unknown = F.sum(col("n") - col("n_known"))
    return (
        user_counts.unpivot(["cohort", "n"], list(domains), "domain", "n_known")
        .groupBy("cohort", "domain")
        .agg(
            F.sum("n").alias("n_clicks"),
            n_unknown.alias("n_unknown"),
            (n_unknown / F.sum("n")).alias("unknown_rate"),
            count_if(col("n_known") == 0).alias("n_users_all_unknown"),
        )
    )
