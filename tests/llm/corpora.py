"""Small synthetic corpora for tests."""

import random

from pyspark.sql.functions import lit

DOCUMENT_FIELDS = "doc_id bigint, text string"
# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "doc checksum row node other label count copy copies kept keep_id digest rank start end block bucket key "
    "position part conv order spans score lang_pred shuffle_key fingerprint n_tokens _salt _ways _ticket a.b"
).split()

SYLLABLES = {
    "en": "th er ing and wh sh ou ly".split(),
    "de": "sch ung ein keit ü ö pf tz".split(),
    "fr": "eau é è que oi ment aux ç".split(),
    "ru": "ст но ра ли ов ж ый ще".split(),
}


def random_words(rng, n_words, language="en"):
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 5)))
        for _ in range(n_words)
    ]


def random_text(seed, n_words, language="en"):
    return " ".join(random_words(random.Random(seed), n_words, language))


def make_documents(spark, rows, schema=DOCUMENT_FIELDS):
    return spark.createDataFrame(list(rows), schema)


def with_clashing_columns(df):
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def edge_case_rows():
    """Return rows covering nulls, blanks, duplicate rows and ids, extreme ids, multibyte characters and long texts."""
    shared_text = random_text(1, 80)
    russian_text = random_text(2, 80, "ru")
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, shared_text),
        (4, shared_text),
        (5, russian_text),
        (5, random_text(3, 60, "de")),
        (None, shared_text),
        (None, random_text(4, 70)),
        (None, None),
        (-(2**63), f"{russian_text} 😀\x00 no\xa0break"),
        (2**62, "One"),
        (6, f"{random_text(5, 40_000)}\n{shared_text}"),
        (7, "a" * 40_000),
        (8, "ab " * 200 + "a" * 90),
    ]


def make_overlapping_documents(seed, n_docs=120):
    """Generate documents from random words and spans of a few shared passages, including some exact duplicates."""
    rng = random.Random(seed)
    passages = [random_words(rng, 120, language) for language in SYLLABLES]
    texts = []
    for _ in range(n_docs):
        words = []
        for _ in range(rng.randint(0, 4)):
            start = rng.randrange(100)
            words += (
                random_words(rng, rng.randint(0, 20))
                + rng.choice(passages)[start : start + rng.randint(1, 60)]
            )
        new_text = "".join(
            word + rng.choice([" "] * 30 + ["\n", "  ", "\t"]) for word in words
        )
        texts.append(rng.choice(texts) if texts and rng.random() < 0.1 else new_text)
    return list(zip(rng.sample(range(10 * n_docs), n_docs), texts))


def min_id_per_component(ids, has_edge):
    """For each index in ``ids``, return the smallest non-null id in its connected component, or None if there is none.

    ``has_edge(i, j)`` returns whether indexes ``i`` and ``j`` are adjacent.
    """
    components = [{i} for i in range(len(ids))]
    for j in range(len(ids)):
        for i in range(j):
            if components[i] is not components[j] and has_edge(i, j):
                components[i] |= components[j]
                for node in list(components[j]):
                    components[node] = components[i]
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
