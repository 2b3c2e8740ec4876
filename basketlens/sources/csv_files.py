"""Read and write RFC 4180 UTF-8 CSV with a header: quotes are doubled, whitespace is kept, empty fields are null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from basketlens.sources.files import StoragePath

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Accept Python's float literals. Spark's own 'NaN' and 'Infinity' are always parsed as well.
    "nanValue": "nan",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}
# Never occurs in the data. Using it as nullValue means only unquoted empty fields are read as null.
_NULL_SENTINEL = "\0null\0"
# Matches a quoted field that closes on the same line. Possessive quantifiers avoid a stack overflow on long fields.
_QUOTED_FIELD_PATTERN = r'(?<![^,])"(?:[^"]++|"")*+"'


def write_csv(table: DataFrame, path: str) -> None:
    """Write a directory of CSV part files with headers. The path must not already exist."""
    table.write.options(**_CSV_OPTIONS).csv(path)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file or directory, in order. Unnamed columns are returned as ''."""
    if not StoragePath(spark, path).exists():
        raise FileNotFoundError(f"{path} is missing")
    header = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    return ["" if name == f"_c{index}" else name for index, name in enumerate(header)]


def read_csv(
    spark: SparkSession, path: str, schema: StructType, keep_empty_text: bool = False
) -> DataFrame:
    """Read the columns in ``schema``, matched by header name, and ignore any others.

    A missing file or column raises immediately. A malformed record, or a part file with a different header,
    fails at scan time. With ``keep_empty_text``, a quoted empty field is read as an empty string, not null.
    """
    header = read_header(spark, path)
    missing_columns = [name for name in schema.names if name not in header]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    file_schema = StructType(
        [
            schema[name] if name in schema.names else StructField(name, StringType())
            for name in header
        ]
    )
    has_strings = any(
        field.name and field.dataType == StringType() for field in file_schema
    )
    reader = spark.read.schema(file_schema).options(
        **_CSV_OPTIONS,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=has_strings and _has_multiline_records(spark, path),
    )
    df = reader.csv(path, nullValue=_NULL_SENTINEL if keep_empty_text else None)
    return df.select(*(f"`{name}`" for name in schema.names))


def read_csv_by_position(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the leading columns of a hand-written file by position using a DDL schema, ignoring its header names."""
    if not StoragePath(spark, path).exists():
        raise FileNotFoundError(f"{path} is missing")
    return spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=True).csv(path)


def record_sort_key() -> Column:
    """Return a sort key that preserves the file's record order. Must be applied directly to the file scan."""
    return F.struct(
        F.input_file_name(), F.input_file_block_start(), F.monotonically_increasing_id()
    )


def _has_multiline_records(spark: SparkSession, path: str) -> bool:
    """Return whether any quoted field spans multiple lines. Quotes inside unquoted fields are ignored.

    Spark reads a multiline file in a single task, so it is worth a parallel scan to rule that out.
    """
    has_unclosed_quote = F.regexp_replace("value", _QUOTED_FIELD_PATTERN, "x").rlike(
        '(?<![^,])"'
    )
    return (
        not spark.read.text(path)
        .filter(F.col("value").contains('"') & has_unclosed_quote)
        .isEmpty()
    )
