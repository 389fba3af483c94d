"""Extract the main text of web pages using tag-path ratios, based on Wu et al. (2013).

An article's paragraphs share one root-to-leaf tag path, and that path has long, well-punctuated blocks. For each page:

1. Sum the text length and punctuation count of every path, and compute their ratios to its block count.
2. Smooth each feature over the path tree, so that headings, lists and tables benefit from the scores of the
   surrounding paragraphs.
3. Combine the features into one score using their geometric mean.
4. Keep the blocks of all paths that reach a given fraction of the best score.

Features are weighted by semantic markup: landmarks are boosted, and explicit boilerplate, such as ``nav``, a sidebar
or a cookie notice, gets zero weight. An ambiguous name incurs a penalty, which article-like ratios can overcome.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from clickloom.llm.html_blocks import HEADING_TAGS, TextBlock, PathNode, parse_blocks
from clickloom.llm.html_names import (
    ARTICLE_WORDS,
    COMMENT_WORDS,
    BOILERPLATE_WORDS,
    descriptive_words,
    is_boilerplate,
)
from clickloom.session import ensure_min_parallelism

PUNCTUATION = ".,;:!?…。，、；：！？،؛؟।"

# Elements that indicate non-article content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())

# Elements that are part of the text flow, as opposed to those that divide a page into regions.
FLOW_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre tbody thead ul".split()
)

# Decay factors for propagating a feature one level down the tree, up within a region, and up out of a region.
DOWNWARD, UPWARD, OUTWARD = 0.95, 0.95, 0.2
LANDMARK_WEIGHT = 5.0
# An article without the headline needs this share of the page's text to be a landmark. Any element with the headline
# qualifies if it also has this many blocks (more than a headline, byline and summary), or if it has most of the text.
LANDMARK_SHARE, LANDMARK_BLOCKS = 0.15, 4
# An element with an ambiguous name gets this weight, and must contain a path with this share of the best path's ratios.
SUSPECT_WEIGHT, SUSPECT_SHARE = 0.25, 0.5
# A form with at least this many blocks (more than a title and a prompt) may wrap the whole page.
FORM_BLOCKS = 3


def extract_main_text(pages: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Replace the ``html`` column with the extracted article in ``text``, overwriting any existing ``text`` column.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with a single space
    in document order. The whole page is parsed. Null or empty HTML, or a page where every path has zero weight, yields
    an empty string. Paths with equal scores are kept or dropped together. Rows are processed independently, with no shuffle.
    """

    @arrow_udf("string")
    def extract_text(html_pages: pa.Array) -> pa.Array:
        texts = (
            main_text((page.as_py() or b"").decode(errors="replace"), threshold)
            for page in html_pages
        )
        return pa.array(texts, pa.string())

    return (
        ensure_min_parallelism(pages)
        .withColumn("text", extract_text(col("html").cast("binary")))
        .drop("html")
    )


def main_text(html: str, threshold: float = 0.4) -> str:
    """Return the joined text of the blocks whose path scores at least ``threshold`` times the page's best score."""
    nodes, blocks = parse_blocks(html)
    scores = path_scores(nodes, blocks)
    is_selected = (scores > 0) & (scores >= threshold * scores.max())
    return " ".join(block.text for block in blocks if is_selected[block.path])


def path_scores(nodes: Sequence[PathNode], blocks: Sequence[TextBlock]) -> np.ndarray:
    """Return the combined score of each path. Paths without text, boilerplate and link lists score zero."""
    path_stats = np.zeros((len(nodes), 4))
    for path, text, unlinked in blocks:
        path_stats[path] += (
            1,
            len(text),
            len(unlinked),
            sum(map(unlinked.count, PUNCTUATION)),
        )
    n_blocks, _, n_chars, n_punctuation = path_stats.T
    is_excluded, is_suspect = _flag_boilerplate(nodes, n_blocks, n_chars)
    features, ranks, _ = _weighted_features(nodes, path_stats, is_excluded, is_suspect)
    if is_suspect.any():
        raw_scores = features.prod(axis=1)
        best_path = raw_scores.argmax()
        ratios = (
            np.sqrt((n_chars + 1) * (n_punctuation + 1))
            / n_blocks.clip(min=1)
            * (raw_scores > 0)
        )
        is_article_like = (
            np.array(_subtree_sums(nodes, ratios >= SUSPECT_SHARE * ratios[best_path]))
            > 0
        )
        # An element that contains the best path despite its penalty is the article's container.
        is_suspect &= (
            np.array(_subtree_sums(nodes, np.arange(len(nodes)) == best_path)) == 0
        )
        features, ranks, name_weights = _weighted_features(
            nodes, path_stats, is_excluded | is_suspect & ~is_article_like, is_suspect
        )
        # Score the remaining suspect paths on per-block ratios only, so a sidebar is not selected just for its size.
        features[name_weights < 1, :2] = features[name_weights < 1, 2:]
    has_weight = features[:, 0] > 0
    _smooth_features(features, nodes, n_blocks, ranks)
    return features.prod(axis=1) ** (1 / features.shape[1]) * has_weight


def _weighted_features(
    nodes: Sequence[PathNode],
    path_stats: np.ndarray,
    is_excluded: np.ndarray,
    is_suspect: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each path's length and punctuation features (total and per block), landmark rank and name-based weight."""
    n_blocks, n_visible_chars, n_chars, n_punctuation = path_stats.T
    name_weights = np.where(is_excluded, 0, np.where(is_suspect, SUSPECT_WEIGHT, 1))
    for path, node in enumerate(nodes):
        name_weights[path] = min(name_weights[path], name_weights[node.parent])
    ranks = _landmark_ranks(
        nodes, n_blocks * (name_weights > 0), n_chars * name_weights
    )
    is_prose = (n_blocks > 0) & (3 * n_chars >= n_visible_chars)
    # A linked heading still counts if it is a landmark's headline or a sibling of prose paragraphs.
    prose_parents = {
        node.parent
        for node, has_prose in zip(nodes, is_prose)
        if has_prose and node.tag == "p"
    }
    is_title = [
        node.tag in HEADING_TAGS
        and node.parent in prose_parents
        or node.tag == "h1"
        and rank > 0
        for node, rank in zip(nodes, ranks)
    ]
    weights = (
        name_weights * (is_prose | (n_blocks > 0) & is_title) * LANDMARK_WEIGHT**ranks
    )

    totals = np.stack([n_chars + 1, n_punctuation + 1], axis=1) * weights[:, None]
    return (
        np.hstack([totals, totals / n_blocks.clip(min=1)[:, None]]),
        ranks,
        name_weights,
    )


def _smooth_features(
    features: np.ndarray,
    nodes: Sequence[PathNode],
    n_blocks: np.ndarray,
    ranks: np.ndarray,
) -> None:
    """Propagate features up and then down the tree in place, decaying at each edge and keeping the maximum per path."""
    for path in range(len(nodes) - 1, 0, -1):
        parent, tag, *_ = nodes[path]
        in_flow = tag in FLOW_TAGS or n_blocks[path] > 1 and tag == "div"
        same_region = ranks[path] == ranks[parent] and (in_flow or ranks[path] > 0)
        np.maximum(
            features[parent],
            features[path] * (UPWARD if same_region else OUTWARD),
            out=features[parent],
        )
    for path in range(1, len(nodes)):
        parent = nodes[path].parent
        # Paragraphs directly under the body should not boost their sibling regions.
        leaves_flow = nodes[parent].tag in ("html", "body") and nodes[path].tag in (
            "div",
            "section",
        )
        np.maximum(
            features[path],
            features[parent] * (OUTWARD if leaves_flow else DOWNWARD),
            out=features[path],
        )


def _subtree_sums(nodes: Sequence[PathNode], values: Sequence[float]) -> list[float]:
    sums = [float(value) for value in values]
    for path in range(len(nodes) - 1, 0, -1):
        sums[nodes[path].parent] += sums[path]
    return sums


def _landmark_type(node: PathNode) -> str | None:
    if node.tag == "main" or "main" in node.names:
        return "main"
    return (
        "article"
        if node.tag == "article" or {"article", "articleBody"} & set(node.names)
        else None
    )


def _flag_boilerplate(
    nodes: Sequence[PathNode], n_blocks: np.ndarray, n_chars: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the elements excluded by their tag or an unambiguous name, and those with a suspect name.

    An element is not flagged if it wraps the page, meaning it contains most of the text along with the headline, the
    main region, or all articles that are not comments. Comments never count toward that text, regardless of length.
    Some sites wrap every page in a form, so for a form it is enough that no landmark lies outside it.
    """
    node_words = [descriptive_words(node.names) for node in nodes]
    n_h1_or_main = _subtree_sums(nodes, [node.tag in ("h1", "main") for node in nodes])
    in_comments = np.zeros(len(nodes), bool)
    for path, (node, words) in enumerate(zip(nodes, node_words)):
        in_comments[path] = in_comments[node.parent] or not (
            n_h1_or_main[path] or words.isdisjoint(COMMENT_WORDS)
        )
    subtree_chars = _subtree_sums(nodes, n_chars * ~in_comments)
    subtree_blocks = _subtree_sums(nodes, n_blocks)
    n_articles = _subtree_sums(nodes, [node.tag == "article" for node in nodes])
    top_heading = min(node.heading for node in nodes)
    is_excluded, is_suspect, in_landmark = np.zeros((3, len(nodes)), bool)
    for path, (node, words) in enumerate(zip(nodes, node_words)):
        is_article_part = (
            in_landmark[node.parent]
            or node.tag in HEADING_TAGS
            or not words.isdisjoint(ARTICLE_WORDS)
        )
        is_page_header = "header" in {node.tag, *words} and not is_article_part
        has_boilerplate_tag = (
            node.tag in BOILERPLATE_TAGS or is_page_header and node.tag == "header"
        )
        has_main_content = (
            n_h1_or_main[path] > 0
            or n_articles[path] == n_articles[0] > 0
            and words.isdisjoint(COMMENT_WORDS)
        )
        if (
            node.tag == "form"
            and subtree_blocks[path] >= FORM_BLOCKS
            and not is_boilerplate(node.names)
        ):
            has_main_content |= (
                n_h1_or_main[0] == n_articles[0] == 0 and node.heading == top_heading
            )
        wraps_page = (
            node.tag in ("html", "body", "main")
            or has_main_content
            and 2 * subtree_chars[path] > subtree_chars[0]
        )
        if not wraps_page:
            is_excluded[path] = has_boilerplate_tag or is_boilerplate(node.names)
            is_suspect[path] = is_page_header or not words.isdisjoint(BOILERPLATE_WORDS)
        in_landmark[path] = in_landmark[node.parent] or _landmark_type(node) is not None
    return is_excluded, is_suspect


def _landmark_ranks(
    nodes: Sequence[PathNode], n_blocks: np.ndarray, n_chars: np.ndarray
) -> np.ndarray:
    """Count the distinct landmark types (main region and article) that enclose each path.

    The headline's container counts as an article even if it is not marked up as one.
    """
    subtree_blocks = _subtree_sums(nodes, n_blocks)
    text_shares = _subtree_sums(nodes, n_chars / max(n_chars.sum(), 1))
    is_candidate = [
        node.heading == "h1" or share >= LANDMARK_SHARE
        for node, share in zip(nodes, text_shares)
    ]
    landmark_types = [
        _landmark_type(node) if qualifies else None
        for node, qualifies in zip(nodes, is_candidate)
    ]
    for path, node in enumerate(nodes):
        for ancestor in (
            (node.parent, nodes[node.parent].parent)
            if node.tag == "h1" and n_blocks[path]
            else ()
        ):
            min_share = (
                LANDMARK_SHARE if subtree_blocks[ancestor] >= LANDMARK_BLOCKS else 0.5
            )
            if text_shares[ancestor] - text_shares[path] >= min_share and nodes[
                ancestor
            ].tag not in ("html", "body", "header"):
                landmark_types[ancestor] = landmark_types[ancestor] or "article"
                break
    enclosing_types: list[set[str | None]] = [{None} for _ in nodes]
    for path, node in enumerate(nodes):
        enclosing_types[path] = enclosing_types[node.parent] | {landmark_types[path]}
    return np.array([len(types) - 1 for types in enclosing_types])
