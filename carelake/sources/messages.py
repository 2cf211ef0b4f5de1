"""Typed message streams: a topic transport's records decoded into fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carelake.operators.serving import decode_published
from carelake.operators.trends import decode_admission_messages
from carelake.operators.vitals import decode_vital_messages


def read_vitals_stream(spark: SparkSession, source, starting: str = "latest") -> DataFrame:
    """patient-vitals decoded into the six vital-sign fields, malformed ones marked.

    ``source`` is a transport; Kafka starts at ``starting`` and tolerates
    offsets lost to retention.
    """
    return decode_vital_messages(source.read_stream(spark, ["patient-vitals"], starting=starting))


def read_admissions_stream(spark: SparkSession, source, start: str = "latest") -> DataFrame:
    """patient-admissions decoded: all nine fields from the latest offset, or the
    four fields of the one-minute variant from the earliest."""
    short = start == "earliest"
    return decode_admission_messages(source.read_stream(spark, ["patient-admissions"], starting=start),
                                     short=short)


def read_result_streams(spark: SparkSession, source, topics: Sequence[str]) -> DataFrame:
    """Several result topics read in one stream from the earliest offset, typed per topic."""
    return decode_published(source.read_stream(spark, list(topics), starting="earliest"))
