"""Classify HTML elements by their id, classes and roles."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping

# Words in element names that indicate non-article content.
COMMENT_WORDS = frozenset("comment commentlist comments disqus replies reply".split())
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts".split()
)
# These also occur in names within an article, such as "related-work" or a page builder's "text-widget".
AMBIGUOUS_WORDS = frozenset("related search share social widget".split())
BOILERPLATE_WORDS = (COMMENT_WORDS | ADVERT_WORDS | AMBIGUOUS_WORDS).union(
    "alert alertdialog banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright dialog "
    "footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo sidebar signup "
    "sponsor sponsored subscribe".split()
)
# Words that only describe the position or structure of a boilerplate element.
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons container content form icons inner left links list main media page "
    "panel post posts primary reader right section site slot stories thread title top unit user wrap wrapper".split()
)
# A name that ends in one of these is boilerplate even if it otherwise looks like a title.
BOILERPLATE_SUFFIXES = frozenset("commentlist comments footer navbar sidebar".split())
# Words that mark a header as an article header rather than a page header.
ARTICLE_WORDS = frozenset("article entry post story".split())
# Prefixes and suffixes of names that describe an element's topic or state, as in "has-sidebar" or "comments-open".
QUALIFIER_PREFIXES = frozenset("category has is no tag with without".split())
STATE_SUFFIXES = frozenset("closed disabled enabled open".split())

SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
DIGITS_PATTERN = re.compile(r"\d+")
# An aria-label with more words than this is treated as a title rather than a name.
MAX_LABEL_WORDS = 2


def element_names(tag: str, attributes: Mapping[str, str]) -> tuple[str, ...]:
    """Return the element's id, classes, roles, microdata, short aria-label and custom tag, with digits removed.

    The id of a section or heading is usually a slug of its title, as in "ad-hoc-networks". Such an id is omitted
    unless it clearly indicates boilerplate. For a subheading, only ids that indicate comments or ads are kept.
    """
    names = [attributes.get(name, "") for name in ("class", "role", "itemprop")]
    names.append(attributes.get("itemtype", "").rpartition("/")[2])
    element_id = attributes.get("id", "")
    if tag in SUBHEADING_TAGS:
        is_title = _looks_like_title(element_id) or descriptive_words(
            [element_id]
        ).isdisjoint(COMMENT_WORDS | ADVERT_WORDS)
    else:
        is_title = (
            tag == "h1"
            or "section" in (tag, *names[0].split())
            and _looks_like_title(element_id)
        )
    if not is_title:
        names.append(element_id)
    if len(label_words := attributes.get("aria-label", "").split()) <= MAX_LABEL_WORDS:
        names += label_words
    if "-" in tag:
        names.append(tag)
    return tuple(DIGITS_PATTERN.sub("", " ".join(names)).split())


def descriptive_words(names: Iterable[str]) -> set[str]:
    """Return the lowercased words in ``names``, skipping names that only describe a topic or state."""
    return {word for words in _split_descriptive_names(names) for word in words}


def is_boilerplate(names: Iterable[str]) -> bool:
    """Whether any of the names leaves no doubt: "cookie-banner" and "share-box" do, "text-widget" does not."""
    for words in _split_descriptive_names(names):
        # A content-and-sidebar layout wrapper also contains the article.
        is_layout = words[0] in ("content", "layout") and "sidebar" in words
        if not is_layout and not (BOILERPLATE_WORDS - AMBIGUOUS_WORDS).isdisjoint(
            words
        ):
            return True
        if (
            significant_words := set(words) - LAYOUT_WORDS - {"widget"}
        ) and significant_words <= AMBIGUOUS_WORDS:
            return True
    return False


def _split_name(name: str) -> list[str]:
    return [word.lower() for word in NAME_WORD_PATTERN.findall(name)]


def _split_descriptive_names(names: Iterable[str]) -> Iterator[list[str]]:
    return (
        words
        for words in map(_split_name, names)
        if words
        and words[0] not in QUALIFIER_PREFIXES
        and words[-1] not in STATE_SUFFIXES
    )


def _looks_like_title(name: str) -> bool:
    """Return whether a name mixes boilerplate words with unrelated words and has no boilerplate suffix."""
    words = _split_name(name)
    is_mixed = not BOILERPLATE_WORDS.isdisjoint(words) and not (
        BOILERPLATE_WORDS | LAYOUT_WORDS
    ).issuperset(words)
    return is_mixed and words[-1] not in BOILERPLATE_SUFFIXES
