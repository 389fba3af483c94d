"""Read raw click CSV files and validate them line by line. Each file's header defines its field order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    get,
    isnull,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    when,
)

from clickloom.defaults import COHORTS
from clickloom.functions.text import ID_DIGITS, INT_DIGITS, INT_OR_MISSING, matches
from clickloom.operators.joins import lookup
from clickloom.sources.lines import read_numbered_lines
from clickloom.sources.tables import has_table, read_table
from clickloom.sources.workspace import materialize

STATUS_OK = "ok"

# Maps each click field to its validation regex and Spark data type.
CLICK_FIELD_FORMATS = {
    "time": (INT_DIGITS, "int"),
    "user_id": (ID_DIGITS, "bigint"),
    "creative_id": (ID_DIGITS, "bigint"),
    "click_times": (INT_OR_MISSING, "int"),
}


def read_click_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw click lines as ``file_name``, ``line_no``, ``cohort`` and ``line``.

    The folder contains either the ``click_lines`` table or the raw files, each nested at any
    depth under a folder named after its cohort.
    """
    if has_table(spark, folder, "click_lines"):
        return read_table(spark, folder, "click_lines")
    cohort = regexp_extract("file_name", rf"(?:\A|/)({'|'.join(COHORTS)})/", 1)
    cohort_error = raise_error(
        concat(lit("no cohort folder in the path "), "file_name")
    )
    return read_numbered_lines(spark, folder).withColumn(
        "cohort", when(cohort == "", cohort_error).otherwise(cohort)
    )


def _split_fields(line: Column) -> Column:
    return split(regexp_replace(line, r"\r\z", ""), ",")


def parse_click_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines, drop valid headers, and add a validation ``status`` and the parsed click fields.

    The click fields are null unless the status is ``ok``. The error statuses are ``bad_header`` (the file has no
    valid header), ``bad_width`` (wrong number of fields) and ``bad_value`` (a field fails validation).
    """
    first_lines = lines.filter("line_no = 1").select(
        "file_name", _split_fields(col("line")).alias("header")
    )
    headers = first_lines.filter(
        sort_array("header") == lit(sorted(CLICK_FIELD_FORMATS))
    ).distinct()
    rows = lookup(
        lines.distinct(),
        materialize(headers, "headers"),
        ["file_name"],
        "left",
        probe=lines,
    )
    rows = rows.filter("header IS NULL OR line_no <> 1").withColumn(
        "fields", _split_fields(col("line"))
    )

    raw = {
        name: get("fields", array_position("header", name).cast("int") - 1)
        for name in CLICK_FIELD_FORMATS
    }
    status = when(isnull("header"), "bad_header").when(
        size("fields") != len(CLICK_FIELD_FORMATS), "bad_width"
    )
    for name, (pattern, _) in CLICK_FIELD_FORMATS.items():
        status = status.when(~matches(raw[name], pattern), "bad_value")
    is_ok = col("status") == STATUS_OK
    parsed = {
        name: when(is_ok, raw[name].try_cast(dtype))
        for name, (_, dtype) in CLICK_FIELD_FORMATS.items()
    }
    return (
        rows.withColumn("status", status.otherwise(STATUS_OK))
        .withColumns(parsed)
        .drop("header", "fields")
    )
