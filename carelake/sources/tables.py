"""Readers for raw clinical tables: Parquet folders, CSV files and text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.sources import schemas

# Tables whose rows may repeat as exact copies, and the column that identifies
# a copy (equal values mean equal rows).
COPY_KEYS: dict[str, str] = {
    "admissions": "ROW_ID",
    "diagnoses_icd": "ROW_ID",
    "chartevents": "ROW_ID",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one Parquet table ``<folder>/<name>.parquet``.

    Columns are selected later by the caller, so Parquet column pruning and
    filter pushdown reach the scan.
    """
    return spark.read.parquet(table_path(folder, name))


def distinct_rows(df: DataFrame, name: str | None = None, key: str | None = None,
                  whole_row: bool = False) -> DataFrame:
    """Drop exact copies of rows.

    When copies are known to share a key (``ROW_ID``), the shuffle is keyed on
    that one column, which spreads evenly whatever the other columns hold; any
    row of a key group is the same row, and later projections prune the other
    columns. ``whole_row`` instead hashes the complete (already narrowed) row,
    which keeps the aggregation hash-based when text columns are present.
    Tables without copies pass through.
    """
    key = key or (COPY_KEYS.get(name) if name else None)
    if key is None and name is not None:
        return df
    if key is None or whole_row:
        return df.dropDuplicates()
    return df.dropDuplicates([key])


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Exploratory CSV read with a header and inferred types.

    Doubled quotes inside quoted fields are honoured. Inference turns an
    all-digit code column into numbers, so pipelines use :func:`read_csv_typed`.
    With ``multi_line`` text may hold line breaks, and each file is read by one
    task; without it, large files are split.
    """
    return spark.read.csv(path, header=True, inferSchema=True, escape='"', multiLine=multi_line)


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
    multi_line: bool = False,
) -> DataFrame:
    """Quote-aware CSV read against a fixed schema; fields with nothing in
    them are null, and two quotes are empty text.

    With ``multi_line`` text may hold line breaks, and each file is read by one
    task; without it, large files are split.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        # stands for a field with nothing in it, so that two quotes stay empty text
        .option("nullValue", "\u0000")
        .option("timestampFormat", timestamp_format)
        .option("timeZone", "UTC")
        .csv(path)
    )


def read_raw_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw clinical extract in CSV form with its declared schema."""
    return read_csv_typed(spark, path, schemas.RAW_TABLES[name])


def split_text_fields(lines: DataFrame, header: str, line_col: str = "value") -> DataFrame:
    """Split CSV lines at every comma, quotes kept, dropping lines equal to the header.

    This is the exploratory reader's view of a CSV file: no quote handling, so
    a field holding a comma yields extra pieces.
    """
    return lines.filter(F.col(line_col) != F.lit(header)).select(
        F.split(F.col(line_col), ",", -1).alias("fields")
    )


def read_text_fields(spark: SparkSession, path: str, header: str) -> DataFrame:
    """Read text lines and split them with :func:`split_text_fields`."""
    return split_text_fields(spark.read.text(path), header)


def external_table(spark: SparkSession, name: str, path: str, ddl_columns: str,
                   bucket_key: str | None = None, buckets: int = 0) -> DataFrame:
    """Declare a catalog table over a Parquet folder if absent, then scan it.

    ``bucket_key`` and ``buckets`` say how the files were cut, if they were.
    """
    cut = f"CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {buckets} BUCKETS" if bucket_key else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl_columns}) USING parquet {cut} LOCATION '{path}'")
    return spark.table(name)


def sql_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as a temporary view and run ``sql`` against it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def col_or_null(df: DataFrame, name: str, dtype: T.DataType) -> Column:
    if name in df.columns:
        return F.col(name).cast(dtype)
    return F.lit(None).cast(dtype)
