"""Admission-stream jobs: published admission messages, trend windows, flagged
admissions and the fan-out to the result topics.

The jobs named ``..._stream`` run the live jobs of :mod:`carelake.streaming.admissions`
over the captured admission topic and return the messages they published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.text import tidy_text
from carelake.operators import serving, trends
from carelake.plans.common import distinct, raw, serving_target
from carelake.session import scratch_dir, use_utc
from carelake.sinks.messages import publish_events
from carelake.streaming import admissions as live
from carelake.streaming.serving import append_trend_backfill
from carelake.streaming.transport import FileTopics, TopicTable

ADMISSION_EVENT_FIELDS = ("HADM_ID", "ADMITTIME", "HOSPITAL_EXPIRE_FLAG", "ADMISSION_TYPE",
                          "ADMISSION_LOCATION", "DIAGNOSIS", "ETHNICITY", "RELIGION", "MARITAL_STATUS")
TIDIED = ADMISSION_EVENT_FIELDS[3:]


def to_admission_events(adm: DataFrame) -> DataFrame:
    """Admission rows as message fields, text stripped of edge white space,
    upper-cased, and null text as ``""``."""
    return adm.select("HADM_ID", "ADMITTIME", "HOSPITAL_EXPIRE_FLAG",
                      *[tidy_text(c).alias(c) for c in TIDIED])


def publish_admission_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every admission row as a keyless JSON message to patient-admissions (a
    topic folder under the shared checkpoint folder) and return the messages decoded back."""
    topics = FileTopics(scratch_dir(spark, "topics"))
    publish_events(to_admission_events(raw(spark, folder, "admissions")), topics, "patient-admissions")
    decoded = trends.decode_admission_messages(topics.read(spark, "patient-admissions"))
    return decoded.select(*ADMISSION_EVENT_FIELDS)


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return raw(spark, folder, "admission_messages")


# Code points of the white space stripped from trend labels, for the DuckDB statements.
_EDGE_SPACE_CODES = [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(8192, 8203),
                     8232, 8233, 8239, 8287, 12288]
_EDGE_SPACE_SQL = " || ".join(f"chr({c})" for c in _EDGE_SPACE_CODES)


def _backfill_sql(key: str) -> str:
    return f"""
SELECT time_bucket(INTERVAL '10 minutes', ADMITTIME, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS time_window,
       coalesce(upper(trim({key}, {_EDGE_SPACE_SQL})), '') AS {key},
       count(*) AS total_admissions
FROM (SELECT DISTINCT * FROM admissions) WHERE ADMITTIME IS NOT NULL GROUP BY ALL
"""


def admission_trends_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Stays per ten-minute window and tidied admission type, from the admissions table,
    appended to the admission_trends serving table as one batch."""
    rows = trends.trend_backfill(distinct(spark, folder, "admissions"), "ADMISSION_TYPE")
    return append_trend_backfill(rows, "ADMISSION_TYPE", *serving_target(spark))


ADMISSION_TRENDS_BACKFILL_SQL = _backfill_sql("ADMISSION_TYPE")


def location_trends_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Stays per ten-minute window and tidied admission location, appended to the
    location_trends serving table."""
    rows = trends.trend_backfill(distinct(spark, folder, "admissions"), "ADMISSION_LOCATION")
    return append_trend_backfill(rows, "ADMISSION_LOCATION", *serving_target(spark))


LOCATION_TRENDS_BACKFILL_SQL = _backfill_sql("ADMISSION_LOCATION")


def diagnosis_trends_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Stays per ten-minute window and tidied diagnosis text, appended to the
    diagnosis_trends serving table."""
    rows = trends.trend_backfill(distinct(spark, folder, "admissions"), "DIAGNOSIS")
    return append_trend_backfill(rows, "DIAGNOSIS", *serving_target(spark))


DIAGNOSIS_TRENDS_BACKFILL_SQL = _backfill_sql("DIAGNOSIS")


def _live_trend(spark: SparkSession, folder: str, topic: str, rule: live.WindowRule | None = None) -> DataFrame:
    """Run the live job of a trend topic over the captured admission messages, with a query
    of its own for the malformed ones; return what it published."""
    use_utc(spark)
    out = scratch_dir(spark, "topics")
    source, sink = TopicTable(folder, "admission_messages"), FileTopics(out)
    queries = [live.publish_trend(spark, source, sink, topic, f"{out}/_checkpoint", rule=rule),
               live.keep_rejects(spark, source, f"{out}/_rejects", f"{out}/_checkpoint")]
    for query in queries:
        query.awaitTermination()
    return serving.decode_published(sink.read(spark, topic)).select(
        "time_window", F.col("label").alias(live.TREND_TOPICS[topic]), "total_admissions")


def admission_trends_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Closed ten-minute windows per normalized admission type, late messages dropped
    and malformed ones kept as rejects."""
    return _live_trend(spark, folder, "admission-trends")


def location_trends_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Closed ten-minute windows per normalized admission location."""
    return _live_trend(spark, folder, "location-trends")


def diagnosis_trends_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Closed ten-minute windows per normalized diagnosis text."""
    return _live_trend(spark, folder, "diagnosis-trends")


def admission_trends_minute_raw_key(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute windows grouped by the raw admission type, normalized after counting."""
    return _live_trend(spark, folder, "admission-trends", live.trend_rule("ADMISSION_TYPE", "1 minute", "1 minute", raw_key=True))


def admission_trends_late_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded, late, still-open and emitted admission messages."""
    return trends.late_accounting(_messages(spark, folder))


def flagged_admissions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the live feed of admissions whose expire flag is set; return what it published."""
    use_utc(spark)
    out = scratch_dir(spark, "topics")
    sink = FileTopics(out)
    live.publish_flagged_admissions(spark, TopicTable(folder, "admission_messages"), sink,
                                    f"{out}/_checkpoint").awaitTermination()
    back = serving.decode_published(sink.read(spark, live.ANOMALY_TOPIC))
    return back.select("id", "admission_time", "readmission")


def publish_admission_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Fan the admission topic out to the four result topics, one live job with its own
    checkpoint for each; return every published message decoded back."""
    use_utc(spark)
    out = scratch_dir(spark, "topics")
    source, sink = TopicTable(folder, "admission_messages"), FileTopics(out)
    queries = [live.publish_trend(spark, source, sink, topic, f"{out}/_checkpoint") for topic in live.TREND_TOPICS]
    queries.append(live.publish_flagged_admissions(spark, source, sink, f"{out}/_checkpoint"))
    for query in queries:
        query.awaitTermination()
    back = serving.decode_published(sink.read(spark, [*live.TREND_TOPICS, live.ANOMALY_TOPIC]))
    return back.select("topic", "time_window", "label", "total_admissions", "id", "admission_time", "readmission")
