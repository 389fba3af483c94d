"""Item vector lookups and aggregations: per vocabulary entry, per sequence step and per user.

``token_vectors`` has one ``vector`` per ``domain`` and ``token``. A vector is valid if it contains
exactly ``width`` finite values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    isnull,
    lit,
    posexplode,
    raise_error,
    sort_array,
    struct,
    when,
)

from clickloom.defaults import (
    AD_KEY,
    CLS_INDEX,
    RESERVED_TOKENS,
    SEED,
    SEQUENCE_LENGTH,
    UNKNOWN_INDEX,
    USER_KEY,
    EMBEDDING_DIM,
)
from clickloom.functions.arrays import (
    divide_vector,
    is_finite_vector,
    sum_vectors,
    zeros,
)
from clickloom.functions.draws import random_vector
from clickloom.functions.packing import pack_array_column
from clickloom.functions.text import token_value
from clickloom.operators.blocks import (
    BLOCK,
    PACKED,
    concat_per_block,
    partition_into_blocks,
    lookup_per_block,
)
from clickloom.operators.cleaning import fill_missing, join_clicks_to_ads
from clickloom.operators.joins import (
    SALT_COLUMN,
    salt_hot_keys,
    order_keys_for_sort,
    find_hot_keys,
    lookup,
)
from clickloom.operators.sequences import collect_in_order, get_earliest_clicks
from clickloom.session import fits_broadcast
from clickloom.sources.workspace import materialize

# Grouping steps with their vectors attached requires a sort, so these blocks must stay small.
SORTED_STEPS_PER_BLOCK = 250_000


def filter_valid_vectors(
    token_vectors: DataFrame, width: int = EMBEDDING_DIM
) -> DataFrame:
    return token_vectors.filter(is_finite_vector(col("vector"), width)).select(
        "domain", "token", "vector"
    )


def _vectors_by_value(token_vectors: DataFrame, domain: str, width: int) -> DataFrame:
    """Return a domain's valid vectors keyed by numeric value, so clicks can join without building token strings."""
    domain_vectors = filter_valid_vectors(
        token_vectors.filter(col("domain") == domain), width
    )
    return domain_vectors.select(
        token_value(domain, col("token")).alias(domain),
        col("vector").alias(f"{domain}_vector"),
    )


def _unknown_vector(token_vectors: DataFrame, domain: str, width: int) -> Column:
    unknown_entry = token_vectors.filter(
        (col("domain") == domain) & (col("token") == RESERVED_TOKENS[UNKNOWN_INDEX])
    )
    return coalesce(
        filter_valid_vectors(unknown_entry, width).select("vector").scalar(),
        zeros(width, "float"),
    )


def build_embedding_table(
    vocabulary: DataFrame,
    token_vectors: DataFrame,
    width: int = EMBEDDING_DIM,
    seed: int = SEED,
) -> DataFrame:
    """Return each vocabulary entry with its valid vector as ``pretrained``, or else a random one as ``drawn``.

    Random values lie between -0.1 and 0.1. Reserved entries are always random, so the padding row is not zero.
    """
    pretrained = filter_valid_vectors(
        token_vectors.filter(~col("token").isin(*RESERVED_TOKENS)), width
    )
    random_init = random_vector("embedding", seed, ["domain", "token"], width, 0.1)
    return vocabulary.join(pretrained, ["domain", "token"], "left").select(
        "domain",
        "idx",
        "token",
        col("vector").alias("pretrained"),
        when(isnull("vector"), random_init).alias("drawn"),
    )


def embed_steps(
    clicks: DataFrame,
    ads: DataFrame,
    token_vectors: DataFrame,
    domains: Sequence[str],
    length: int = SEQUENCE_LENGTH,
    width: int = EMBEDDING_DIM,
) -> DataFrame:
    """Return one row for each of a user's earliest matched clicks, with the domain vectors concatenated.

    A token without a valid vector falls back to its domain's UNK vector, or zeros; ``n_unknown`` counts these tokens.
    Histories are truncated before the wide vectors are joined. Vectors of a domain small enough to broadcast are never
    shuffled. Those of a larger domain are shuffled once to each user block that needs them, not once per step.
    """
    steps = _get_earliest_steps(clicks, ads, domains, length)
    vector_tables = _materialize_domain_vectors(token_vectors, domains, width)
    return _build_embedded_steps(
        steps, token_vectors, vector_tables, width, USER_KEY
    ).drop(BLOCK)


def embed_users(
    clicks: DataFrame,
    ads: DataFrame,
    token_vectors: DataFrame,
    domains: Sequence[str],
    length: int = SEQUENCE_LENGTH,
    width: int = EMBEDDING_DIM,
    side: DataFrame | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Return the result of ``build_sequence_inputs`` on ``embed_steps``, including ``n_unknown``.

    Steps are aggregated within their existing partitions.
    ``side`` has one row per user and is inner-joined before the vectors, so that its join does not shuffle them.
    Prefer ``as_bytes`` for inputs that only a neural network reads: Spark stores and transfers binary much faster.
    """
    steps = _get_earliest_steps(clicks, ads, domains, length)
    side_cols = []
    if side is not None:
        steps = steps.join(side, list(USER_KEY))
        side_cols = side.drop(*USER_KEY).columns
    group_cols = [*order_keys_for_sort(USER_KEY), *side_cols]
    vector_tables = _materialize_domain_vectors(token_vectors, domains, width)
    if all(map(fits_broadcast, vector_tables.values())):
        users = build_sequence_inputs(
            _build_embedded_steps(
                steps, token_vectors, vector_tables, width, group_cols
            ),
            ["n_unknown"],
            group_cols,
        )
    else:
        sorted_steps = sort_array(collect_list(struct("position", *domains)))
        histories = materialize(
            steps.groupBy(*group_cols).agg(sorted_steps.alias(PACKED)), "owners"
        )
        unknown_vectors = [
            _unknown_vector(token_vectors, domain, width).alias(domain)
            for domain in domains
        ]
        unknown_table = (
            clicks.sparkSession.range(1, numPartitions=1)
            .select(*unknown_vectors)
            .toArrow()
        )
        fallbacks = {
            domain: unknown_table[domain][0].values.to_numpy() for domain in domains
        }
        users = concat_per_block(
            histories, USER_KEY, vector_tables, fallbacks, as_bytes
        )
    users = users.select(*USER_KEY, "seq_len", "n_unknown", "inputs", *side_cols)
    return pack_array_column(users, "inputs") if as_bytes else users


def _get_earliest_steps(
    clicks: DataFrame, ads: DataFrame, domains: Sequence[str], length: int
) -> DataFrame:
    return get_earliest_clicks(join_clicks_to_ads(clicks, ads, domains), length).select(
        *USER_KEY, "position", *domains
    )


def _materialize_domain_vectors(
    token_vectors: DataFrame, domains: Sequence[str], width: int
) -> dict[str, DataFrame]:
    vector_tables = {
        domain: _vectors_by_value(token_vectors, domain, width) for domain in domains
    }
    if fits_broadcast(token_vectors):
        return vector_tables
    # Until a domain is materialized separately, its size estimate is that of all domains combined.
    return {
        domain: materialize(table, "domain-vectors")
        for domain, table in vector_tables.items()
    }


def _build_embedded_steps(
    steps: DataFrame,
    token_vectors: DataFrame,
    vector_tables: Mapping[str, DataFrame],
    width: int,
    group_cols: Sequence[str],
) -> DataFrame:
    """Build the rows of ``embed_steps``, including ``BLOCK`` if any domain is too large to broadcast."""
    n_unknown = sum(isnull(f"{domain}_vector").cast("int") for domain in vector_tables)
    vectors = [
        coalesce(f"{domain}_vector", _unknown_vector(token_vectors, domain, width))
        for domain in vector_tables
    ]
    derived_cols = [n_unknown.alias("n_unknown"), concat(*vectors).alias("vector")]
    return _join_step_vectors(
        steps, vector_tables, group_cols, derived_cols, value_bytes=4 * width
    )


def _join_step_vectors(
    steps: DataFrame,
    vector_tables: Mapping[str, DataFrame],
    group_cols: Sequence[str],
    derived_cols: Sequence[Column],
    **size_options: int,
) -> DataFrame:
    """Join steps to their domain vectors and select ``group_cols``, ``BLOCK`` if used, position and ``derived_cols``."""
    large_tables = {
        domain: table
        for domain, table in vector_tables.items()
        if not fits_broadcast(table)
    }
    if large_tables:
        steps = lookup_per_block(steps, large_tables, group_cols, **size_options)
        group_cols = [*group_cols, BLOCK]
    for domain, table in vector_tables.items():
        if domain not in large_tables:
            steps = lookup(steps, table, [domain], "left")
    return steps.select(*group_cols, "position", *derived_cols)


def embed_indexes(
    samples: DataFrame,
    embedding_table: DataFrame,
    domains: Sequence[str],
    strict: bool = True,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Like ``embed_steps``, but per ``sample`` ID, for samples already encoded as ``idx_1``, ``idx_2`` and so on.

    ``embedding_table`` comes from ``build_embedding_table`` on the vocabulary used for encoding. A missing index
    fails the job if ``strict``, and otherwise maps to the unknown token. Padding and a leading CLS produce no step.
    Each sample's ``passthrough_cols`` are copied to its steps.
    """
    zipped = arrays_zip(
        *[col(f"idx_{i}").alias(domain) for i, domain in enumerate(domains, 1)]
    )
    unpadded = samples.select(
        "sample",
        *passthrough_cols,
        posexplode(F.slice(zipped, 1, col("seq_len"))).alias("position", "step"),
    )
    steps = unpadded.select("sample", *passthrough_cols, "position", "step.*").filter(
        col(domains[0]) != CLS_INDEX
    )
    vector_tables, vectors = {}, []
    for domain in domains:
        columns = [
            col("idx").alias(domain),
            coalesce("pretrained", "drawn").alias(f"{domain}_vector"),
        ]
        domain_vectors = vector_tables[domain] = materialize(
            embedding_table.filter(col("domain") == domain).select(*columns),
            "embedding-table",
        )
        fallback = (
            []
            if strict
            else [
                domain_vectors.filter(col(domain) == UNKNOWN_INDEX)
                .drop(domain)
                .scalar()
            ]
        )
        vectors.append(coalesce(f"{domain}_vector", *fallback))
    missing_index_error = raise_error(
        "the samples hold an index that the embedding table lacks"
    )
    vector = coalesce(concat(*vectors), missing_index_error).alias("vector")
    return _join_step_vectors(
        steps,
        vector_tables,
        ["sample", *passthrough_cols],
        [vector],
        rows_per_block=SORTED_STEPS_PER_BLOCK,
    )


def build_sequence_inputs(
    embedded_steps: DataFrame,
    sum_cols: Sequence[str] = (),
    by: Sequence[str] = USER_KEY,
) -> DataFrame:
    """Return each sequence's ``seq_len``, the totals of ``sum_cols``, and its concatenated step vectors as ``inputs``."""
    totals = [
        aggregate(name, lit(0), lambda total, count: total + count).alias(name)
        for name in sum_cols
    ]
    group_cols = [*by, BLOCK] if BLOCK in embedded_steps.columns else by
    users = collect_in_order(
        embedded_steps, group_cols, ["position"], [*sum_cols, "vector"]
    )
    return users.select(*by, "seq_len", *totals, flatten("vector").alias("inputs"))


def embed_ads(
    ads: DataFrame,
    token_vectors: DataFrame,
    domain: str = "creative_id",
    width: int = EMBEDDING_DIM,
) -> DataFrame:
    """Return each ad's ``vector``, null if missing or invalid, so that a single join matches and embeds clicks."""
    ads_with_vectors = lookup(
        fill_missing(ads),
        _vectors_by_value(token_vectors, domain, width),
        [domain],
        "left",
    )
    return ads_with_vectors.select(*AD_KEY, col(f"{domain}_vector").alias("vector"))


def embed_clicks(
    clicks: DataFrame,
    ads: DataFrame | None,
    token_vectors: DataFrame,
    domain: str = "creative_id",
    width: int = EMBEDDING_DIM,
) -> DataFrame:
    """Return the user key and ``vector`` of each matched click; the vector is null if missing or invalid.

    ``ads`` can be None for an already cleaned log. Vectors too large to broadcast are shuffled to user blocks,
    so that a per-user sum is fully aggregated before its shuffle.
    """
    domain_vectors = _vectors_by_value(token_vectors, domain, width)
    user_clicks = (
        clicks if ads is None else join_clicks_to_ads(clicks, ads, [domain])
    ).select(*USER_KEY, domain)
    if fits_broadcast(domain_vectors):
        user_clicks = lookup(user_clicks, domain_vectors, [domain], "left")
    else:
        domain_vectors = materialize(domain_vectors, "domain-vectors")
        salted = materialize(
            salt_hot_keys(user_clicks, find_hot_keys(clicks, USER_KEY), USER_KEY),
            "clicked-items",
        )
        blocks = partition_into_blocks(
            salted, [*USER_KEY, SALT_COLUMN], {(domain,): domain_vectors}, 4 * width
        )
        user_clicks = blocks.lookup(
            blocks.rows(), domain_vectors, blocks.requests([domain])
        )
    return user_clicks.select(*USER_KEY, col(f"{domain}_vector").alias("vector"))


def sum_vectors_per_user(
    click_vectors: DataFrame, width: int = EMBEDDING_DIM
) -> DataFrame:
    """Aggregate ``embed_clicks`` output per user: ``n_clicks``, ``n_known`` (non-null vectors) and their sum, ``total``."""
    return click_vectors.groupBy(*USER_KEY).agg(
        F.count("*").alias("n_clicks"),
        F.count("vector").alias("n_known"),
        sum_vectors("vector", width).alias("total"),
    )


def mean_vector() -> Column:
    """Return the mean of the known vectors of a ``sum_vectors_per_user`` row, or zeros if there are none."""
    return divide_vector(col("total"), col("n_known"))


def mean_pool_per_user(
    click_vectors: DataFrame, width: int = EMBEDDING_DIM
) -> DataFrame:
    """Average the non-null vectors from ``embed_clicks`` into one dense ``features`` vector per user."""
    return (
        sum_vectors_per_user(click_vectors, width)
        .withColumn("features", mean_vector())
        .drop("total")
    )
