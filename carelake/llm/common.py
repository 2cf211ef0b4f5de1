"""Helpers shared by the training-text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import checkpoint_root
from carelake.sources.tables import read_table

# A word is a run of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return: the white space ``bytes.split()`` cuts at.
WORD = r"[^\x20\x09-\x0D]+"

# Arrow batches sent to Python workers hold at most this many bytes of rows, so
# a run of very long documents cannot fill a worker's memory.
BATCH_BYTES = 8 << 20

# A side joined by broadcast holds at most this many (narrow) rows.
BROADCAST_ROWS = 200_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    bound_batches(spark)
    return read_table(spark, folder, "documents")


def bound_batches(spark: SparkSession) -> None:
    """Cap the bytes of an Arrow batch for this session's Python stages."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def n_words(text: Column) -> Column:
    """Number of words as a long; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Every executor can read it, so losing one costs no recomputation of the
    steps before it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def sized(df: DataFrame) -> DataFrame:
    """A checkpointed table, marked for broadcast when it is small enough.

    Larger tables keep no mark and are joined by a shuffle.
    """
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def text_bytes(column: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """UTF-8 bytes of each text in turn; a null text gives no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    for value in column.cast(pa.large_binary() if wide else pa.binary()):
        yield value.as_py() or b""
