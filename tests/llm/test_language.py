import math
import random
import re
import string
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from clickloom.llm import queries
from clickloom.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.compare import assert_same_rows, get_physical_plan, rows_of
from tests.llm.corpora import (
    SYLLABLES,
    make_documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

LABELLED_FIELDS = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, random_text(seed, 60, language), language)
        for language in SYLLABLES
        for seed in range(100, 110)
    ]
    return fit_language_model(
        make_documents(
            spark, [*rows, (1, None, "en"), (2, "xyz", None)], LABELLED_FIELDS
        )
    )


def ngrams(text):
    padded = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
    return [
        padded[start : start + size]
        for size in (1, 2, 3)
        for start in range(len(padded) - size + 1)
    ]


def test_posteriors_match_reference_naive_bayes(spark):
    rows = [
        (1, "The hat, the cat.", "en"),
        (2, "that", "en"),
        (3, "Die Katze hat 2 Hüte", "de"),
    ]
    counts = {
        "en": Counter(ngrams(rows[0][1]) + ngrams(rows[1][1])),
        "de": Counter(ngrams(rows[2][1])),
    }
    vocabulary = counts["en"].keys() | counts["de"].keys()

    def joint_probability(text, language, prior):
        total = counts[language].total() + 0.1 * len(vocabulary)
        return prior * math.prod(
            (counts[language][ngram] + 0.1) / total
            for ngram in ngrams(text)
            if ngram in vocabulary
        )

    texts = ["hat", "ü!", "a qq"]
    languages, scores = fit_language_model(
        make_documents(spark, rows, LABELLED_FIELDS)
    ).predict([text.encode() for text in texts])
    for text, language, score in zip(texts, languages, scores):
        joint_probs = {
            "en": joint_probability(text, "en", 2 / 3),
            "de": joint_probability(text, "de", 1 / 3),
        }
        assert (language, score) == (
            max(joint_probs, key=joint_probs.get),
            pytest.approx(max(joint_probs.values()) / sum(joint_probs.values()), 1e-4),
        )


def test_prediction_uses_full_text(model):
    assert model.predict(
        [f"{random_text(1, 20_000)} {random_text(2, 80_000, 'de')}".encode()]
    )[0].tolist() == ["de"]


def test_edge_case_rows_and_clashing_columns(spark, model):
    docs = with_clashing_columns(
        make_documents(spark, [*edge_case_rows(), (9, "12 -- ٣ ²")])
    )
    predictions_df = identify_languages(docs, model)
    assert (
        predictions_df.columns == docs.columns
        and get_physical_plan(predictions_df).count("ArrowEvalPython") == 1
    )
    rows = predictions_df.collect()
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    undetermined = [(row.doc_id, row.score) for row in rows if row.lang_pred == "und"]
    assert_same_rows(undetermined, [(doc_id, 0.0) for doc_id in (1, 2, 3, None, 9)])
    assert sorted(row.lang_pred for row in rows if row.doc_id in (4, 5)) == [
        "de",
        "en",
        "en",
        "ru",
    ]
    assert rows_of(
        filter_by_language(docs, model, languages=["de"]).select("doc_id", "score")
    ) == [(5, "extra")]


def test_tie_resolves_to_first_language_and_is_filtered_out(spark):
    docs = make_documents(
        spark, [(1, "same", "fr"), (2, "same", "de")], LABELLED_FIELDS
    )
    tied_model = fit_language_model(docs)
    assert (
        rows_of(identify_languages(docs, tied_model).select("lang_pred", "score"))
        == [("de", 0.5)] * 2
    )
    assert filter_by_language(docs, tied_model).isEmpty()


def test_rejects_unknown_scripts_and_gibberish_but_keeps_unseen_prose(
    spark, larger_tables
):
    docs = queries.read_table(spark, larger_tables, "documents")
    rng = random.Random(1)
    trained_model = fit_language_model(docs.filter("doc_id % 2 = 0"))
    # The last text is synthetic gibberish made of random letters.
    noise = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(100)
    )
    texts = [
        "这是用另一种语言写成的文本",
        "это совсем другой язык",
        "μια εντελώς άλλη γλώσσα",
        noise,
    ]
    unknown_docs = make_documents(spark, enumerate(texts))
    predictions = identify_languages(unknown_docs, trained_model).collect()
    assert [row.score for row in predictions] == [0.0] * 4 and {
        row.lang_pred for row in predictions
    } <= set(trained_model.languages)
    assert filter_by_language(unknown_docs, trained_model).isEmpty()
    assert identify_languages(docs, trained_model).filter("score = 0").isEmpty()


def test_unlabelled_and_empty_input(spark, model):
    docs = make_documents(
        spark, [(1, "words", None), (2, "123", None)], LABELLED_FIELDS
    )
    empty_model = fit_language_model(docs)
    assert {
        row.lang_pred for row in identify_languages(docs, empty_model).collect()
    } == {"und"}
    assert rows_of(filter_by_language(docs, empty_model)) == [(1, "words", None)]
    assert identify_languages(docs.limit(0), model).collect() == []


def test_query_is_accurate_on_held_out_documents_and_ignores_their_labels(
    spark, larger_tables, tmp_path
):
    docs = queries.read_table(spark, larger_tables, "documents")
    predictions_df = queries.document_languages(spark, larger_tables)
    rows = predictions_df.join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert len(is_correct) > 200 and sum(is_correct) / len(is_correct) > 0.97

    mislabelled_df = predictions_df.join(docs, "doc_id").withColumn(
        "lang", expr("if(held_out, 'xx', lang)")
    )
    mislabelled_df.select(*docs.columns).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        rows_of(queries.document_languages(spark, str(tmp_path))),
        rows_of(predictions_df),
    )


def test_too_many_labels_raises(spark):
    with pytest.raises(ValueError, match="at most 256 languages"):
        fit_language_model(
            make_documents(
                spark, [(i, "text", str(i)) for i in range(257)], LABELLED_FIELDS
            )
        )
