"""Table access shared by the named jobs."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from carelake.session import scratch_dir, use_utc
from carelake.sources.tables import distinct_rows, read_table
from carelake.streaming.vitals import rejected_records


def raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw table as stored, in a UTC session."""
    use_utc(spark)
    return read_table(spark, folder, name)


def distinct(spark: SparkSession, folder: str, name: str, where: Column | None = None,
             columns: Sequence[str] | None = None) -> DataFrame:
    """A raw table with exact copies counted once.

    A row filter is applied before copies are removed (a copy passes a filter
    exactly when its original does), so it reaches the Parquet scan and the
    de-duplication shuffle only carries the rows that are kept. With
    ``columns`` (which must hold the copy key) only those columns are read and
    copies are removed by hashing the narrow rows, a cheaper plan than keeping
    one of each key's rows when the table is large.
    """
    df = raw(spark, folder, name)
    if where is not None:
        df = df.filter(where)
    if columns is not None:
        return df.select(*columns).dropDuplicates()
    return distinct_rows(df, name)


def serving_target(spark: SparkSession, root: str | None = None) -> tuple[str, str]:
    """A serving folder, by default a fresh one under the shared checkpoint folder, and a
    catalog database of its own, so tables declared over it never point elsewhere."""
    root = root or scratch_dir(spark, "serving")
    return root, "carelake_serving_" + hashlib.sha256(root.encode()).hexdigest()[:12]


def keep_rejects(spark: SparkSession, messages: DataFrame, *payload) -> None:
    """Write the malformed ones of ``messages`` to a rejects folder under the shared checkpoint folder."""
    rejected_records(messages, *payload).write.parquet(scratch_dir(spark, "rejects"))


# DuckDB fragments shared by the SQL statements that state what the jobs return.
SQL_UTC_DATE = "CAST(timezone('UTC', {c}) AS DATE)"
SQL_CALENDAR_DAYS = (
    "CAST(date_diff('day', CAST(timezone('UTC', ADMITTIME) AS DATE), "
    "CAST(timezone('UTC', DISCHTIME) AS DATE)) AS INTEGER)"
)
SQL_ELAPSED_DAYS = (
    "CAST(floor((epoch_us(DISCHTIME) - epoch_us(ADMITTIME)) / 86400000000.0) AS INTEGER)"
)
