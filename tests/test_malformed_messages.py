"""Malformed messages and topic offsets; every message and text here is made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelake.operators import serving, vitals
from carelake.streaming.transport import FileTopics

GOOD = b'{"subject_id": 1, "icustay_id": 2, "charttime": "2150-01-01 00:00:00", "vital_sign": 220045, "value": 70.5, "unit": "bpm"}'
BAD = [GOOD.replace(b"70.5", b'"NaN"'), GOOD.replace(b'"', b"'"), GOOD + b" x", GOOD + GOOD, GOOD + b"," + GOOD,
       GOOD.replace(b"bpm", b"\xff\xfe"), GOOD.replace(b"70.5", b'"70.5"'), b"[1]", b"", GOOD[:-5]]


def _messages(spark, topic: str, values: list[bytes]):
    rows = [(topic, 0, i, bytearray(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, value binary").withColumn(
        "timestamp", F.timestamp_seconds(F.lit(0)))


def test_vital_decoder_rejects_each_malformed_form(spark):
    got = vitals.decode_vital_messages(_messages(spark, "patient-vitals", [GOOD, GOOD.replace(b"70.5", b"NaN"), *BAD]))
    rows = sorted(got.collect(), key=lambda r: r["offset"])
    assert [r["malformed"] for r in rows] == [False, False] + [True] * len(BAD)
    assert rows[0]["value"] == 70.5 and rows[1]["value"] != rows[1]["value"]
    assert all(r["subject_id"] is None for r in rows[2:])


def test_serving_loader_rejects_each_malformed_form(spark):
    good = b'{"id": 5, "admission_time": null, "readmission": "1"}'
    bad = [good + b" x", good + b"," + good, good.replace(b'"1"', b"3000000000"), b"\xff" + good, good.replace(b"null", b'"\xff"')]
    messages = _messages(spark, "readmission-anomalies", [good, *bad])
    route = serving.ROUTES["readmission-anomalies"]
    assert [tuple(r) for r in serving.accepted_rows(messages, route).collect()] == [(5, None, 1)]
    assert sorted(r["offset"] for r in serving.rejected_rows(messages).collect()) == [1, 2, 3, 4, 5]
    assert serving.latest_anomalies(messages).count() == 0
    plan = serving.rejected_rows(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parse_json") + plan.count("parseJson") <= 1


def test_topics_are_written_in_parallel_with_unique_offsets(spark, scratch):
    topics = FileTopics(scratch)
    batch = spark.range(0, 600, numPartitions=300).select(F.col("id").cast("string").cast("binary").alias("value"))
    for number in range(2):
        topics.write_batch(batch, "t", number)
    records = topics.read(spark, "t")
    assert records.select("partition", "offset").distinct().count() == records.count() == 1200
    assert records.select("partition").distinct().count() == 300
