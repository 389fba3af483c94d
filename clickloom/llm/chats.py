"""Render chat logs as training texts, dropping conversations that are a prefix of a longer one.

A service that logs every request logs the full history each time, so most logged conversations are a prefix of
another. Prefixes are detected with rolling hashes over turns. Texts are only read again to render the remaining ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    floor,
    length,
    lit,
    max_by,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from clickloom.llm.documents import MAX_DOC_ID
from clickloom.operators.joins import lookup
from clickloom.operators.ranking import number_rows_skew_aware
from clickloom.sources.workspace import materialize_and_release_shuffles, tidy_workspace

TURN_COLUMNS = ["conv", "order", "digest"]
PART_KEY = ["conv", "part"]
# The two 64-bit halves of a 128-bit prefix hash.
HASH_LANES = ["high", "low"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text, ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render the conversations in ``turns`` (conv_id, turn, role, text) that are not a prefix of a longer one.

    Conversations are compared by the roles and exact texts of their ordered turns; gaps in turn numbers are ignored.
    Among duplicate conversations the smallest conv_id is kept. Duplicate rows count as one turn. Distinct turns with
    the same number are all kept, ordered by digest, and null turn numbers sort last. A null text is treated as empty,
    a null role becomes the template's ``missing_role``, and rows with a null conv_id form one conversation. Other
    columns are ignored.

    Returns conv_id, part, n_turns, n_logged (the number of identical conversations), text, loss_spans and n_parts.
    Loss spans are zero-based, end-exclusive code point ranges covering the text and closing of each trained turn. A
    conversation is one row with part 0, or is split into ``n_parts`` rows if it exceeds ``turns_per_part`` turns.
    """
    if turns_per_part < 1:
        raise ValueError("a part has at least one turn")
    normalized = turns.select(
        "conv_id",
        coalesce(col("conv_id").cast("bigint"), lit(MAX_DOC_ID)).alias("conv"),
        coalesce(col("turn").cast("bigint"), lit(MAX_DOC_ID)).alias("order"),
        coalesce("role", lit(template.missing_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    ).withColumn(
        "digest",
        unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256)).substr(1, 16),
    )
    with tidy_workspace(turns.sparkSession) as retain:
        numbered = number_rows_skew_aware(
            materialize_and_release_shuffles(
                normalized.select(*TURN_COLUMNS).distinct(), "turns"
            ),
            ["conv"],
            ["order", "digest"],
        )
        prefixes = _add_prefix_hashes(
            numbered.withColumn("part", floor((col("position") - 1) / turns_per_part))
        )
        parts = prefixes.filter((col("position") - 1) % turns_per_part == 0).select(
            *PART_KEY
        )
        maximal = _maximal_conversations(prefixes).withColumn(
            "n_parts", ceil(col("position") / turns_per_part)
        )
        output_parts = retain(
            materialize_and_release_shuffles(
                lookup(parts, maximal.drop("position"), ["conv"]), "kept-parts"
            )
        )
        overflow_turns = retain(
            materialize_and_release_shuffles(
                prefixes.filter("part > 0").select(*TURN_COLUMNS, "part"), "later-turns"
            )
        )

    # Only turns after a conversation's first part need a lookup, so the texts are usually shuffled only once.
    with_part = lookup(normalized, overflow_turns, TURN_COLUMNS, "left").fillna(
        0, ["part"]
    )
    sorted_turns = sort_array(collect_set(struct("order", "digest", "role", "text")))
    grouped = with_part.groupBy(*PART_KEY).agg(
        F.min("conv_id").alias("conv_id"), sorted_turns.alias("turns")
    )
    return _render(grouped.join(output_parts, PART_KEY), template)


def _add_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add each turn's prefix hash: the previous prefix hash XOR the hash of this turn and its position.

    XOR is associative, so the running hash is computed per part and then combined with the preceding parts' totals.
    """
    turns = materialize_and_release_shuffles(
        turns.withColumns({lane: _turn_hash(lane) for lane in HASH_LANES}),
        "numbered-turns",
    )
    part_hashes = turns.groupBy(*PART_KEY).agg(
        *(bit_xor(lane).alias(lane) for lane in HASH_LANES)
    )
    preceding_window = (
        Window.partitionBy("conv")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_hashes = part_hashes.select(
        *PART_KEY,
        *(
            bit_xor(lane).over(preceding_window).alias(f"{lane}_before")
            for lane in HASH_LANES
        ),
    )
    running_window = Window.partitionBy(*PART_KEY).orderBy("position")
    running_hashes = {
        lane: bit_xor(lane)
        .over(running_window)
        .bitwiseXOR(zeroifnull(f"{lane}_before"))
        for lane in HASH_LANES
    }
    hashed = turns.join(
        preceding_hashes.filter("part > 0"), PART_KEY, "left"
    ).withColumns(running_hashes)
    return materialize_and_release_shuffles(
        hashed.select(*turns.columns), "prefix-hashes"
    )


def _turn_hash(lane: str) -> Column:
    return xxhash64(lit(lane), "position", "digest")


def _maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return ``conv``, ``n_logged`` and the last ``position`` of conversations that are not a prefix of a longer one."""
    prefix_key = [*HASH_LANES, "position"]
    last_turns = prefixes.groupBy("conv").agg(
        *(max_by(name, "position").alias(name) for name in prefix_key)
    )
    deduplicated = last_turns.groupBy(*prefix_key).agg(
        F.min("conv").alias("conv"), count("*").alias("n_logged")
    )
    # XOR is its own inverse, so XORing a turn's hash out of its prefix hash gives the previous prefix hash.
    previous_hashes = [
        col(lane).bitwiseXOR(_turn_hash(lane)).alias(lane) for lane in HASH_LANES
    ]
    proper_prefixes = prefixes.filter("position > 1").select(
        *previous_hashes, (col("position") - 1).alias("position")
    )
    return deduplicated.join(proper_prefixes.distinct(), prefix_key, "anti").select(
        "conv", "n_logged", "position"
    )


def _render(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    opening, separator, closing = map(
        lit, (template.opening, template.separator, template.closing)
    )

    def render_turn(turn: Column) -> Column:
        return concat(opening, turn["role"], separator, turn["text"], closing)

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc["end"] + length(render_turn(turn))
        span = struct(
            (end - length(turn["text"]) - len(template.closing)).alias("start"),
            end.alias("end"),
        )
        is_trained = turn["role"].isin(*template.trained_roles)
        spans = when(is_trained, array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(end.alias("end"), spans.alias("spans"))

    initial = struct(lit(0), array()).cast(
        "struct<end: bigint, spans: array<struct<start: bigint, end: bigint>>>"
    )
    return parts.select(
        "conv_id",
        "part",
        size("turns").cast("bigint").alias("n_turns"),
        "n_logged",
        array_join(transform("turns", render_turn), "").alias("text"),
        aggregate("turns", initial, accumulate_spans)["spans"].alias("loss_spans"),
        "n_parts",
    )
