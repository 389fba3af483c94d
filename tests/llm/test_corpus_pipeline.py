from collections import Counter

import corpus_pipeline
from clickloom.llm.queries import SCHEMAS
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


def run_stages(spark, docs, output_dir):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(output_dir)).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
        yield docs


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    languages = ["en", "de"] * 30
    rows = [
        (
            doc_id,
            random_text(doc_id, 900, lang),
            lang,
            "web" if doc_id < 50 else "books",
            0,
        )
        for doc_id, lang in enumerate(languages)
    ]
    injected_texts = {
        100: "12345 !!!",
        101: rows[0][1],
        102: rows[2][1].upper(),
        103: f"{rows[4][1]} end",
    }
    docs = make_documents(
        spark,
        rows
        + [(doc_id, text, "en", "web", 0) for doc_id, text in injected_texts.items()],
        SCHEMAS["documents"],
    )
    stage_dfs = list(run_stages(spark, docs, tmp_path))
    after_language_filter, after_exact_dedup, after_near_dedup, after_mixing = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs[:-1]
    )
    assert all(df.columns == docs.columns for df in stage_dfs[:-1])
    assert after_language_filter == Counter([*range(60), 101, 102, 103])
    assert after_exact_dedup == after_language_filter - Counter([0])
    assert after_near_dedup == after_exact_dedup - Counter([102, 103])
    assert (
        after_mixing.keys() < after_near_dedup.keys() and max(after_mixing.values()) > 1
    )
    assert (
        Counter(row.doc_id for row in stage_dfs[-1].filter("piece = 0").collect())
        == after_mixing
    )

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        rows_of(corpus_pipeline.run(spark, str(tmp_path))), rows_of(stage_dfs[-1])
    )


def test_edge_case_rows_and_clashing_columns(spark, tmp_path):
    rows = [
        (*row, [None, "en"][i % 2], [None, "web"][i % 3 > 0], None)
        for i, row in enumerate(edge_case_rows())
    ]
    docs = with_clashing_columns(make_documents(spark, rows, SCHEMAS["documents"]))
    *intermediate_dfs, packed_df = run_stages(spark, docs, tmp_path)
    assert all(
        df.dtypes == docs.dtypes and set(rows_of(df)) <= set(rows_of(docs))
        for df in intermediate_dfs
    )
    assert packed_df.filter("piece = 0").count() == intermediate_dfs[-1].count() > 0


def test_empty_table(spark, tmp_path):
    assert all(
        df.isEmpty()
        for df in run_stages(
            spark, make_documents(spark, [], SCHEMAS["documents"]), tmp_path
        )
    )
