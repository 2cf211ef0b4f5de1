"""Category checks, category indexes and feature assembly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _long_form(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, category) rows, one per input row and column."""
    return df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("category")) for c in cols
        ])).alias("kv")
    ).select("kv.column", "kv.category")


def usable_categoricals(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cardinality of every column; keep the columns with at least two values.

    Every column is checked in one pass: the data is turned into
    (column, category) pairs, deduplicated and counted per column.
    """
    counts = (
        _long_form(df, cols).filter(F.col("category").isNotNull()).distinct()
        .groupBy("column").agg(F.count(F.lit(1)).alias("cardinality"))
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return names.join(counts, "column", "left").select(
        "column",
        F.coalesce("cardinality", F.lit(0)).cast("long").alias("cardinality"),
        (F.coalesce("cardinality", F.lit(0)) >= 2).alias("keep"),
    )


def kept_columns(df: DataFrame, cols: Sequence[str]) -> list[str]:
    """Names of the columns that vary (a handful of rows reach the driver)."""
    keep = {r["column"] for r in usable_categoricals(df, cols).filter("keep").collect()}
    return [c for c in cols if c in keep]


def category_indexes(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Index of each category per column: most frequent first, ties by category text."""
    freq = (
        _long_form(train, cols).filter(F.col("category").isNotNull())
        .groupBy("column", "category").agg(F.count(F.lit(1)).alias("frequency"))
    )
    w = Window.partitionBy("column").orderBy(F.col("frequency").desc(), F.col("category").asc())
    return freq.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


def index_categories(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Add ``<col>_index`` per column: categories indexed most frequent first (ties
    alphabetical), learned from ``fit_on`` (default ``df``); unseen ones get the
    extra last index."""
    indexer = StringIndexer(inputCols=list(cols), outputCols=[f"{c}_index" for c in cols],
                            handleInvalid="keep", stringOrderType="frequencyDesc")
    return indexer.fit(fit_on if fit_on is not None else df).transform(df)


def one_hot(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``<col>_encoded`` one-hot vectors for indexed columns, the last category dropped."""
    encoder = OneHotEncoder(inputCols=[f"{c}_index" for c in cols], outputCols=[f"{c}_encoded" for c in cols],
                            dropLast=True)
    return encoder.fit(df).transform(df)


def encoding_stages(cols: Sequence[str]) -> list:
    """Index (most frequent first) and one-hot encode categorical columns.

    The indexer gives a category unseen in training the extra last index; the
    encoder's category count includes that index and ``dropLast`` removes its
    slot, so an unseen category's block is all zeros while every known
    category keeps its own slot.
    """
    indexed = [f"{c}_index" for c in cols]
    encoded = [f"{c}_encoded" for c in cols]
    return [
        StringIndexer(inputCols=list(cols), outputCols=indexed, handleInvalid="keep",
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="error", dropLast=True),
    ]


def assemble_features(numeric: Sequence[str], cols: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(
        inputCols=[*numeric, *[f"{c}_encoded" for c in cols]], outputCol="features", handleInvalid="keep"
    )


def fit_feature_pipeline(train: DataFrame, numeric: Sequence[str], cols: Sequence[str]) -> PipelineModel:
    """Fit the encoders on training rows only."""
    return Pipeline(stages=[*encoding_stages(cols), assemble_features(numeric, cols)]).fit(train)
