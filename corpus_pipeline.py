"""From raw documents to sharded training data.

``run(spark, folder)`` takes the documents of a folder through ``STAGES``. Each
stage gets what the one before it kept, written as Parquet and read again, so a
lost executor costs at most part of one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carelake.llm import decontaminate, mixing, quality, sharding, simhash
from carelake.llm.common import bound_batches
from carelake.session import scratch_dir
from carelake.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    bound_batches(spark)
    return quality.kept_documents(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    bound_batches(spark)
    return simhash.keep_first_of_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the folder's benchmark."""
    bound_batches(spark)
    return decontaminate.clean_documents(docs, decontaminate.halves(read_table(spark, folder, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out or repeat documents so that each source has its share of the words."""
    return mixing.mixed_documents(docs)


def place_on_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard that each document goes to."""
    return sharding.placed(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_documents),
    ("near-duplicate documents", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", place_on_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The sharded training documents made from ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    out = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}.parquet"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
