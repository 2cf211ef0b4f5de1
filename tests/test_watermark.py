"""Arrival-order watermark replay against a brute-force loop, and the live
stream against the replay when each micro-batch holds one message."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from carelake.operators import trends
from carelake.plans import admissions_stream
from carelake.streaming import admissions as live
from carelake.streaming.transport import FileTopics

TEN_MINUTES = dt.timedelta(minutes=10)


def _admission_records(spark, times):
    # Admission messages made up for the test: one per event time, arriving in list order.
    rows = []
    for i, t in enumerate(times):
        payload = {"HADM_ID": i, "ADMITTIME": t, "HOSPITAL_EXPIRE_FLAG": 0, "ADMISSION_TYPE": "EMERGENCY",
                   "ADMISSION_LOCATION": "X", "DIAGNOSIS": "Y", "ETHNICITY": "", "RELIGION": "",
                   "MARITAL_STATUS": ""}
        rows.append(("patient-admissions", 0, i, dt.datetime(2026, 3, 1, 0, 0, 0) + dt.timedelta(seconds=i),
                     json.dumps(payload).encode()))
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value binary")


def test_late_example(spark):
    times = ["2150-01-01 10:01:00", "2150-01-01 10:15:00", "2150-01-01 10:02:00",
             "2150-01-01 10:25:00", "2150-01-01 10:26:00", "2150-01-01 10:03:00"]
    records = _admission_records(spark, times)
    got = [tuple(r) for r in trends.trend_replay(records, "ADMISSION_TYPE").collect()]
    assert got == [(dt.datetime(2150, 1, 1, 10, 0), "EMERGENCY", 2)]
    acc = trends.late_accounting(records).first()
    assert (acc.decoded_messages, acc.late_messages, acc.open_messages, acc.emitted_messages) == (6, 1, 3, 2)


def _window_start(t: dt.datetime, minutes: int = 10) -> dt.datetime:
    return t.replace(minute=t.minute - t.minute % minutes, second=0, microsecond=0)


def brute_force(rows, delay=TEN_MINUTES, minutes=10):
    """Per-message loop over the arrival order."""
    rows = sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    latest = None
    kept, late = [], 0
    for _, _, _, t, key in rows:
        end = _window_start(t, minutes) + dt.timedelta(minutes=minutes)
        if latest is not None and end <= latest - delay:
            late += 1
        else:
            kept.append((t, key))
        latest = t if latest is None else max(latest, t)
    final = latest - delay
    counts = {}
    for t, key in kept:
        start = _window_start(t, minutes)
        if start + dt.timedelta(minutes=minutes) <= final:
            k = (start, key.strip(" ").upper() if key is not None else None)
            counts[k] = counts.get(k, 0) + 1
    return sorted((s, k, n) for (s, k), n in counts.items()), late


def test_replay_matches_brute_force(spark, medium):
    decoded = trends.decode_admission_messages(spark.read.parquet(f"{medium}/admission_messages.parquet"))
    timed = decoded.filter(~F.col("malformed") & F.col("ADMITTIME").isNotNull())
    rows = [(r.timestamp, r.partition, r.offset, r.ADMITTIME, r.ADMISSION_TYPE) for r in timed.collect()]
    want, late = brute_force(rows)
    got = admissions_stream.admission_trends_stream(spark, medium).collect()
    assert sorted((r.time_window, r.ADMISSION_TYPE, r.total_admissions) for r in got) == \
        sorted(want, key=lambda x: (x[0], x[1] or ""))
    assert admissions_stream.admission_trends_late_drops(spark, medium).first().late_messages == late


def test_stream_with_one_message_per_batch_equals_replay(spark, scratch):
    times = ["2150-01-01 10:01:00", "2150-01-01 10:15:00", "2150-01-01 10:02:00",
             "2150-01-01 10:25:00", "2150-01-01 10:26:00", "2150-01-01 10:03:00"]
    records = _admission_records(spark, times)
    source, sink = FileTopics(f"{scratch}/in"), FileTopics(f"{scratch}/out")
    for i in range(len(times)):
        source.write_records(records.filter(F.col("offset") == i), "patient-admissions", batch_id=i)
    queries = live.publish_admission_outputs(spark, source, sink, f"{scratch}/ck", trigger=None)
    for q in queries.values():
        q.awaitTermination()
    # maxFilesPerTrigger is not set, so the first run may read everything at once;
    # run a per-file replay as its own query to get one message per micro-batch.
    per_file = FileTopics(f"{scratch}/in")
    timed = live.timed_admissions(per_file.read_stream(spark, ["patient-admissions"], max_files_per_trigger=1))
    q = (live.trend_stream(timed, "ADMISSION_TYPE").writeStream.outputMode("append")
         .format("memory").queryName("one_per_batch").option("checkpointLocation", f"{scratch}/ck1")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = [tuple(r) for r in spark.table("one_per_batch").collect()]
    want = [tuple(r) for r in trends.trend_replay(records, "ADMISSION_TYPE").collect()]
    assert got == want
    assert len(sink.read(spark, "admission-trends").collect()) >= 1
