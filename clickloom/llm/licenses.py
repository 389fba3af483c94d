"""Detect license notices and SPDX tags in documents.

A single Aho-Corasick automaton scans a text's words for all notice phrases and SPDX identifier tags, in time
independent of the number of phrases. The license expression after each tag is parsed and evaluated. The result is a
heuristic corpus filter, not legal advice: a text that merely discusses a license also matches.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    col,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    transform,
)

from clickloom.llm.license_expressions import (
    TERMS_BY_LABEL,
    UNKNOWN_LABEL,
    LicenseTerms,
    ExpressionResult,
    evaluate,
    tokenize_expression,
)
from clickloom.llm.terms import fold
from clickloom.session import ensure_min_parallelism

SPDX_TAG = "spdx license identifier"
RESERVED_LABEL = "reserved"
# Maps each notice phrase to the label of its license family.
NOTICES = {
    "affero general public license": "agpl",
    "agplv3": "agpl",
    "gnu agpl": "agpl",
    "apache license": "apache",
    "apache org licenses": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "boost software license": "bsl",
    "business source license": "busl",
    "cc by": "cc-by",
    "creative commons attribution": "cc-by",
    "creativecommons org licenses by": "cc-by",
    "cc by nc": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creativecommons org licenses by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution no derivative works": "cc-by-nd",
    "creative commons attribution no derivatives": "cc-by-nd",
    "creativecommons org licenses by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creativecommons org licenses by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creativecommons org publicdomain zero": "cc0",
    "common development and distribution license": "cddl",
    "eclipse public license": "epl",
    "european union public license": "eupl",
    "gnu free documentation license": "gfdl",
    "gnu general public license": "gpl",
    "gnu gpl": "gpl",
    "gplv2": "gpl",
    "gplv3": "gpl",
    "isc license": "isc",
    "gnu lgpl": "lgpl",
    "lesser general public license": "lgpl",
    "lgplv2": "lgpl",
    "lgplv3": "lgpl",
    "library general public license": "lgpl",
    "mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "mozilla public license": "mpl",
    "open database license": "odbl",
    "proprietary and confidential": "proprietary",
    "released into the public domain": "public-domain",
    "all rights reserved": RESERVED_LABEL,
    "server side public license": "sspl",
}
NOTICES |= {
    phrase.replace("license", "licence"): NOTICES[phrase]
    for phrase in NOTICES
    if phrase.endswith("license")
}

SCAN_FIELDS = (
    "n_words bigint, mentions array<struct<"
    "word: bigint, phrase: string, expression: string, labels: array<string>, terms: int>>"
)
MENTION_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "phrase": pa.string(),
        "expression": pa.string(),
        "labels": pa.list_(pa.string()),
        "terms": pa.int32(),
    }
)
SCAN_TYPE = pa.struct({"n_words": pa.int64(), "mentions": pa.list_(MENTION_TYPE)})

Mention = tuple[int, str, str | None, list[str], int]


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Return each row's doc_id, n_words, license ``mentions``, and the resulting ``labels``, ``terms`` and ``score``.

    ``notices`` maps phrases to labels. A phrase matches wherever its words appear consecutively, ignoring case and
    punctuation; matches may be nested. Mentions are sorted by ``word``, the 0-based index of their first word, then
    by phrase. An SPDX tag mention also includes its ``expression``, whose terms are unknown if it is malformed.

    A document's terms are the strictest among its SPDX tags, or among its notices if it has no tags. "All rights
    reserved" precedes many open-source licenses, so it only counts when nothing else matches. The score increases with
    strictness, up to 1. A text that is null, empty or has no mentions gets no labels, null terms and a score of 0.
    Each row is scanned in full and independently, so duplicate rows and null ids need no special handling and the
    scan needs no shuffle.
    """
    scanned = ensure_min_parallelism(docs.select("doc_id", "text")).select(
        "doc_id", _scan_column(col("text"), notices).alias("scan")
    )
    strictness = _effective_terms(col("mentions"))
    return scanned.select("doc_id", "scan.*").withColumns(
        {
            "labels": sort_array(array_distinct(flatten("mentions.labels"))),
            "terms": get(
                lit([terms.name.lower() for terms in LicenseTerms]), strictness - 1
            ),
            "score": coalesce(strictness / len(LicenseTerms), lit(0.0)),
        }
    )


def filter_by_license(
    docs: DataFrame,
    strictest_allowed: LicenseTerms = LicenseTerms.PERMISSIVE,
    keep_unmarked: bool = True,
    notices: Mapping[str, str] = NOTICES,
) -> DataFrame:
    """Keep the rows whose terms (see ``scan_licenses``) are no stricter than ``strictest_allowed``, with all columns.

    ``keep_unmarked`` controls whether rows that mention no license are kept, including null and empty texts.
    """
    strictness = _effective_terms(_scan_column(col("text"), notices)["mentions"])
    return docs.filter(
        coalesce(strictness <= int(strictest_allowed), lit(keep_unmarked))
    )


def _effective_terms(mentions: Column) -> Column:
    def precedence_key(mention: Column) -> Column:
        is_grant = ~array_contains(mention["labels"], RESERVED_LABEL)
        return struct(
            mention["expression"].isNotNull(), is_grant, mention["terms"].alias("terms")
        )

    return array_max(transform(mentions, precedence_key))["terms"]


def _scan_column(text: Column, notices: Mapping[str, str]) -> Column:
    phrase_by_pattern = {
        _join_words(fold(phrase.encode()).split()): phrase
        for phrase in [*notices, SPDX_TAG]
    }
    if len(phrase_by_pattern) <= len(notices) or _join_words([]) in phrase_by_pattern:
        raise ValueError("every phrase needs words of its own")

    @arrow_udf(f"struct<{SCAN_FIELDS}>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for pattern, phrase in phrase_by_pattern.items():
            automaton.add_word(pattern, (pattern.count(" ") - 1, phrase))
        automaton.make_automaton()
        for texts in batches:
            yield pa.array(
                [_scan_text(text.as_py() or b"", automaton, notices) for text in texts],
                SCAN_TYPE,
            )

    return scan(text.cast("binary"))


def _join_words(words: list[bytes]) -> str:
    """Join and pad words with single spaces so that only whole words match. Each byte decodes to one character."""
    return f" {b' '.join(words).decode('latin-1')} "


def _scan_text(
    text: bytes, automaton: ahocorasick.Automaton, notices: Mapping[str, str]
) -> tuple[int, list[Mention]]:
    words = fold(text).split()
    normalized = _join_words(words)
    mentions = []
    tag_positions = []
    prev_end = words_seen = 0
    for end, (n_words, phrase) in automaton.iter(normalized):
        prev_end, words_seen = end, words_seen + normalized.count(" ", prev_end, end)
        if phrase == SPDX_TAG:
            tag_positions.append(words_seen - n_words)
        else:
            label = notices[phrase]
            mentions.append(
                (
                    words_seen - n_words,
                    phrase,
                    None,
                    [label],
                    TERMS_BY_LABEL.get(label, LicenseTerms.UNKNOWN),
                )
            )
    return len(words), sorted(
        [*mentions, *_parse_spdx_tags(text, tag_positions)]
        if tag_positions
        else mentions
    )


def _parse_spdx_tags(text: bytes, tag_positions: list[int]) -> Iterator[Mention]:
    """Evaluate the expression after each SPDX tag, up to the next tag. Positions are the tags' first-word indices."""
    in_word = np.frombuffer(fold(text), np.uint8) != ord(" ")
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    for position, next_position in pairwise([*tag_positions, None]):
        raw_expression = text[
            ends[position + SPDX_TAG.count(" ")] : (
                None if next_position is None else starts[next_position]
            )
        ]
        tokens = tokenize_expression(
            raw_expression.lstrip(b":= \t\"'").decode("ascii", "replace")
        )
        try:
            result = evaluate(tokens)
        except ValueError:
            result = ExpressionResult([UNKNOWN_LABEL], LicenseTerms.UNKNOWN)
        yield position, SPDX_TAG, " ".join(tokens), *result
