"""The training-text jobs: each reads its tables from ``folder`` and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from carelake.llm import (decontaminate, divergence, html_text, mixing, passages, quality, repeats, sharding, simhash, tokens)
from carelake.llm.common import bound_batches, documents
from carelake.sources.tables import read_table


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that repeat, nearly or exactly, an earlier one: where they are and what they repeat."""
    return passages.repeated_passages(documents(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return sharding.placed(documents(spark, folder).select("doc_id", "source", "n_chars"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of sources by weight takes."""
    return mixing.mixed(documents(spark, folder))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    return repeats.without_repeats(documents(spark, folder))


def token_directory(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Place and checksum of every document's token ids, read back from the ORC files that hold them.

    ``tokenizers`` is the folder of the tokenizer file, by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE)
    return tokens.stored_directory(documents(spark, folder), file)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    bound_batches(spark)
    return html_text.page_texts(read_table(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    items = decontaminate.halves(read_table(spark, folder, "benchmark"))
    return decontaminate.contaminated(documents(spark, folder), items)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    return quality.judged(documents(spark, folder)).drop("lang", "source")


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are from each other, and the terms that set each apart."""
    return divergence.source_divergences(documents(spark, folder))
