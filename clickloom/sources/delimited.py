"""Read and write comma- or space-delimited files with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, transform
from pyspark.sql.types import DoubleType, FloatType, StructType

from clickloom.defaults import MISSING
from clickloom.functions.numbers import four_decimals
from clickloom.sources.files import require_overwritable

# Cap the file size, since a compressed file is not splittable and is read by a single task.
ROWS_PER_COMPRESSED_FILE = 1_000_000


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str,
    separator: str = ",",
    header: bool = True,
    missing: str = MISSING,
) -> DataFrame:
    """Read a delimited file or a folder of part files. A malformed line fails the job.

    With a header, columns are matched by name, in any order, and extra columns are ignored.
    Without one, they are matched to ``schema`` by position.
    """
    expected_schema = StructType.fromDDL(schema)
    options = {
        "sep": separator,
        "header": header,
        "nullValue": missing,
        "mode": "FAILFAST",
    }
    if not header:
        return spark.read.csv(path, expected_schema, **options)
    file_columns = spark.read.csv(path, **options).columns
    missing_columns = [
        name for name in expected_schema.names if name not in file_columns
    ]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {missing_columns}")
    file_schema = StructType()
    for name in file_columns:
        file_schema.add(
            name,
            (
                expected_schema[name].dataType
                if name in expected_schema.names
                else "string"
            ),
        )
    return spark.read.csv(path, file_schema, enforceSchema=False, **options).select(
        *expected_schema.names
    )


def write_delimited(
    df: DataFrame,
    path: str,
    separator: str = ",",
    header: bool = True,
    missing: str = "",
    compression: str | None = None,
) -> None:
    """Write ``df`` as a folder of part files, formatting floating-point columns to four decimals."""
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]
    formatted = df.withColumns(
        {name: four_decimals(col(name)) for name in float_columns}
    )
    writer = formatted.write.mode("overwrite")
    if compression:
        writer = writer.option("maxRecordsPerFile", ROWS_PER_COMPRESSED_FILE)
    output_path = require_overwritable(df.sparkSession, path)
    writer.csv(
        output_path,
        sep=separator,
        header=header,
        nullValue=missing,
        compression=compression,
    )


def expand_array(df: DataFrame, column: str, prefix: str, width: int) -> DataFrame:
    """Replace an array column with columns ``<prefix>0``, ``<prefix>1`` and so on, preserving column order."""
    elements = [f"`{column}`[{i}] AS `{prefix}{i}`" for i in range(width)]
    return df.selectExpr(
        *[
            expr
            for name in df.columns
            for expr in (elements if name == column else [f"`{name}`"])
        ]
    )


def expand_array_as_decimals(
    df: DataFrame, column: str, prefix: str, width: int
) -> DataFrame:
    """Apply ``expand_array`` with the elements formatted as four-decimal strings.

    Formatting in a single ``transform`` compiles faster than one expression per column.
    """
    return expand_array(
        df.withColumn(column, transform(column, four_decimals)), column, prefix, width
    )
