"""Jobs collect per-stage row counts during the write, and augmented sample files match the reported counts."""

import pytest
from pyspark.sql.functions import col

from clickloom.defaults import MODEL_DOMAINS
from clickloom.queries import preparation
from clickloom.queries.sql_parts import VOCABULARY_CTE
from tests.compare import (
    assert_same_rows,
    read_json_output,
    read_output_lines,
    rows_of,
    sql_rows,
    collect_stage_metrics,
)


def build_two_stage_pipeline(stage_metrics, df):
    observed_df = stage_metrics.watch("read", df, odd=col("id") % 2 == 1)
    return stage_metrics.watch("grouped", observed_df.groupBy(col("id") % 10).count())


EXPECTED_SHAPES = {
    "read": {"rows": 100, "odd": 50, "columns": 1},
    "grouped": {"rows": 10, "columns": 2},
}


def reference_sample_line(user_id, histories, age, dropped_position=0):
    fields = [user_id]
    for history in histories:
        indices = [
            index
            for position, index in enumerate(history, 1)
            if position != dropped_position
        ][:46]
        fields += [*indices, *[0] * (46 - len(indices)), len(indices)]
    return " ".join(map(str, [*fields, *[int(age == label) for label in range(1, 11)]]))


@pytest.mark.parametrize("folder", ["odd_tables", "tables"])
def test_sample_files_contain_original_and_augmented_lines(
    spark, request, tmp_path, monkeypatch, folder
):
    if folder == "odd_tables":
        request.getfixturevalue("no_broadcast")
    folder = request.getfixturevalue(folder)
    monkeypatch.setattr(preparation, "new_folder", lambda *_: str(tmp_path))
    rows = preparation.augmented_sample_files(spark, folder).collect()
    history_exprs = [
        f"list(coalesce(idx, 2) ORDER BY position) FILTER (domain = '{domain}')"
        for domain in MODEL_DOMAINS
    ]
    sql = f"""
        WITH {VOCABULARY_CTE} SELECT cohort, user_id, [{", ".join(history_exprs)}], if(cohort = 'train', any_value(age), 0)
        FROM tokens LEFT JOIN vocabulary USING (domain, token) LEFT JOIN user_labels USING (user_id)
        WHERE cohort = 'test' OR age BETWEEN 1 AND 10 GROUP BY cohort, user_id"""
    users = {
        (cohort, user_id): (user_id, *rest)
        for cohort, user_id, *rest in sql_rows(sql, folder)
    }
    assert sorted(row[:2] for row in rows) == sorted(users)
    lines_by_split = {split: [] for split in ("tr", "va_1", "va_2", "te")}
    for row in rows:
        user = users[row[:2]]
        assert (row.n_clicks, row.line) == (
            len(user[1][0]),
            reference_sample_line(*user),
        )
        assert len(row.dropped_positions) == 2 * (
            row.n_clicks > 11 and row.split in ("tr", "va_1")
        )
        assert row.copy_lines == [
            reference_sample_line(*user, position) for position in row.dropped_positions
        ]
        assert all(1 <= position <= row.n_clicks for position in row.dropped_positions)
        lines_by_split[row.split] += [row.line, *row.copy_lines]

    stage_metrics = read_json_output(tmp_path / "reports/rnn3_001_age_stages.json")
    for split, lines in lines_by_split.items():
        actual_lines = read_output_lines(
            tmp_path
            / f"rnn3/001/age/cohort={'test' if split == 'te' else 'train'}/split={split}"
        )
        assert sorted(actual_lines) == sorted(lines) and stage_metrics["written"][
            split
        ] == len(lines)
    expected = [
        row[1:3]
        for row in sorted(sql_rows(preparation.SAMPLE_STAGE_SHAPES_SQL, folder))[:4]
    ]
    expected += [
        (stage, sum(map(len, lines_by_split.values())))
        for stage in ("augmented", "written")
    ]
    assert [
        (stage, metrics["rows"]) for stage, metrics in stage_metrics.items()
    ] == expected
