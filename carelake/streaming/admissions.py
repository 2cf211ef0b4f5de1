"""Admission-stream jobs: trend windows and the flagged-admission feed.

One source definition fans out to four queries, one per result topic, each
with its own checkpoint: admission, location and diagnosis trends (tumbling
windows on ADMITTIME with a watermark, append mode, so each closed window is
published once) and the stateless readmission-anomalies feed. Late messages
are dropped by the watermark; ``lastProgress`` reports them as
``numRowsDroppedByWatermark``.

Spark advances the watermark between micro-batches, so rows of one batch are
judged against the previous batch's watermark. With one message per batch
this is exactly the arrival-order rule of
:mod:`carelake.operators.watermark`; with larger batches the job may keep a
few messages that a per-message rule drops. :func:`publish_trend` applies that
rule whatever the batches are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.functions.messages import encode_messages
from carelake.functions.text import normalize_label
from carelake.operators import trends
from carelake.sources import schemas
from carelake.streaming.vitals import rejected_records, start_rejects
from carelake.streaming.windows import WindowRule, publish_closed_windows, window_start

ADMISSIONS_TOPIC = "patient-admissions"
TREND_TOPICS = {
    "admission-trends": "ADMISSION_TYPE",
    "location-trends": "ADMISSION_LOCATION",
    "diagnosis-trends": "DIAGNOSIS",
}
ANOMALY_TOPIC = "readmission-anomalies"


def with_event_time(stream: DataFrame, time_col: str = "ADMITTIME", delay: str = "10 minutes") -> DataFrame:
    """Make ``time_col`` the event time; the watermark trails the latest one by ``delay``."""
    return stream.withWatermark(time_col, delay)


def timed_admissions(stream: DataFrame, delay: str = "10 minutes", short: bool = False) -> DataFrame:
    """Well-formed admission messages with a time, under an event-time watermark."""
    decoded = trends.decode_admission_messages(stream, short=short)
    timed = decoded.filter(~F.col("malformed") & F.col("ADMITTIME").isNotNull())
    return with_event_time(timed, "ADMITTIME", delay)


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as late in its last micro-batch."""
    progress = query.lastProgress or {}
    return sum(op.get("numRowsDroppedByWatermark", 0) for op in progress.get("stateOperators", []))


def trend_stream(timed: DataFrame, key: str, size: str = "10 minutes") -> DataFrame:
    """Counts per window and space-trimmed, upper-cased label."""
    return trends.window_counts(timed, normalize_label(key), key, "ADMITTIME", size)


def raw_key_trend_stream(timed: DataFrame, key: str = "ADMISSION_TYPE", size: str = "1 minute") -> DataFrame:
    """Variant: count per raw label, normalize after counting."""
    counted = trends.window_counts(timed, F.col(key), "_raw", "ADMITTIME", size)
    return counted.select("time_window", normalize_label("_raw").alias(key), "total_admissions")


def admission_trends(timed: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Admissions per window and normalized admission type."""
    return trend_stream(timed, "ADMISSION_TYPE", size)


def location_trends(timed: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Admissions per window and normalized admission location."""
    return trend_stream(timed, "ADMISSION_LOCATION", size)


def diagnosis_trends(timed: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Admissions per window and normalized diagnosis text."""
    return trend_stream(timed, "DIAGNOSIS", size)


def admission_trends_raw_key(timed: DataFrame, size: str = "1 minute") -> DataFrame:
    """Admissions per window grouped by the raw admission type, normalized after counting."""
    return raw_key_trend_stream(timed, "ADMISSION_TYPE", size)


def publish_admission_outputs(
    spark: SparkSession,
    source,
    sink,
    checkpoint: str,
    size: str = "10 minutes",
    delay: str = "10 minutes",
    trigger: str | None = None,
    rejects_path: str | None = None,
) -> dict[str, StreamingQuery]:
    """Start one query per result topic (plus one for rejects); each has its own
    checkpoint under ``checkpoint`` and resumes from it on restart."""
    queries: dict[str, StreamingQuery] = {}
    for topic, key in TREND_TOPICS.items():
        timed = timed_admissions(source.read_stream(spark, [ADMISSIONS_TOPIC]), delay)
        messages = encode_messages(trend_stream(timed, key, size))
        queries[topic] = sink.write_stream(messages, topic, f"{checkpoint}/{topic}", "append", trigger)
    queries[ANOMALY_TOPIC] = publish_flagged_admissions(spark, source, sink, checkpoint, trigger)
    if rejects_path:
        queries["rejects"] = keep_rejects(spark, source, rejects_path, checkpoint, trigger)
    return queries


def trend_rule(key: str, size: str = "10 minutes", delay: str = "10 minutes", raw_key: bool = False) -> WindowRule:
    """Admissions per window and normalized label.

    With ``raw_key`` the label is normalized after counting, and only the four
    fields of the one-minute variant are read.
    """
    label = F.col(key) if raw_key else normalize_label(key)

    def message(closed: DataFrame) -> DataFrame:
        return closed.select(window_start(size).alias("time_window"), normalize_label("label").alias(key),
                             F.col("n").alias("total_admissions"))

    return WindowRule(
        "ADMITTIME", delay, ("label",), message=message,
        prepare=lambda records: trends.arrival_rows(records, size, short=raw_key),
        count=lambda rows: rows.groupBy("window_end", label.alias("label")).agg(F.count("*").alias("n")))


def publish_trend(spark: SparkSession, source, sink, topic: str, checkpoint: str, trigger: str | None = None,
                  rule: WindowRule | None = None) -> StreamingQuery:
    """Publish the closed windows of one trend topic, late messages judged in arrival order.

    Unlike :func:`publish_admission_outputs` the result does not depend on how
    the stream is cut into micro-batches.
    """
    return publish_closed_windows(source.read_stream(spark, [ADMISSIONS_TOPIC]), rule or trend_rule(TREND_TOPICS[topic]),
                                  sink, topic, f"{checkpoint}/{topic}", trigger)


def keep_rejects(spark: SparkSession, source, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Append the malformed admission messages to the Parquet folder ``path``."""
    rejects = rejected_records(source.read_stream(spark, [ADMISSIONS_TOPIC]), schemas.ADMISSION_PAYLOAD, ("ADMITTIME",))
    return start_rejects(rejects, path, f"{checkpoint}/rejects", trigger)


def publish_flagged_admissions(spark: SparkSession, source, sink, checkpoint: str,
                               trigger: str | None = None) -> StreamingQuery:
    """Publish each admission whose expire flag is set to readmission-anomalies."""
    decoded = trends.decode_admission_messages(source.read_stream(spark, [ADMISSIONS_TOPIC]))
    return sink.write_stream(encode_messages(trends.flagged_admissions(decoded)), ANOMALY_TOPIC,
                             f"{checkpoint}/{ANOMALY_TOPIC}", "append", trigger)


def publish_minute_trends(spark: SparkSession, source, sink, checkpoint: str,
                          trigger: str | None = None) -> StreamingQuery:
    """One-minute trends grouped by the raw admission type (one-minute watermark)."""
    timed = timed_admissions(source.read_stream(spark, [ADMISSIONS_TOPIC]), "1 minute", short=True)
    messages = encode_messages(admission_trends_raw_key(timed))
    return sink.write_stream(messages, "admission-trends", f"{checkpoint}/admission-trends-minute",
                             "append", trigger)
