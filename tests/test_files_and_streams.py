"""File round trips, the curated warehouse, and the restartable alert stream."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from carelake.ml import features
from carelake.plans import statistics, warehouse
from carelake.sources import schemas
from carelake.streaming.transport import FileTopics

from tests.oracle import rows


def test_csv_round_trip_keeps_text(spark, odd):
    original = spark.read.parquet(f"{odd}/admissions.parquet").dropDuplicates(["ROW_ID"])
    back = statistics.csv_round_trip_admissions(spark, odd)
    text_cols = [f.name for f in schemas.ADMISSIONS.fields if f.dataType.simpleString() == "string"]
    want = original.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in text_cols else F.col(c)
                             for c in original.columns])
    assert rows(back.collect()) == rows(want.collect())


def test_text_fields_split_on_every_comma(spark, small):
    got = {r.ROW_ID: r.fields for r in statistics.text_line_fields(spark, small).collect()}
    adm = {r.ROW_ID: r.DIAGNOSIS for r in spark.read.parquet(f"{small}/admissions.parquet").collect()}
    assert set(got) == set(adm)
    for row_id, fields in got.items():
        commas = (adm[row_id] or "").count(",")
        assert len(fields) == 19 + commas


def test_warehouse_rerun_replaces_output(spark, small, scratch):
    first = sorted(warehouse.build_warehouse(spark, small, scratch, "wh_test").collect())
    second = sorted(warehouse.build_warehouse(spark, small, scratch, "wh_test").collect())
    assert first == second
    assert spark.table("wh_test.diagnoses_icd").filter(F.col("ICD9_CODE").startswith("0")).count() > 0
    assert spark.read.parquet(f"{scratch}/parquet/admissions").count() == dict(first)["admissions"]


def test_gauge_stream_equals_batch_gauge(spark, medium, scratch):
    from carelake.operators import serving as batch
    from carelake.operators.vitals import decode_vital_messages
    from carelake.streaming import serving as gauges

    source = FileTopics(f"{scratch}/in")
    records = spark.read.parquet(f"{medium}/vitals_messages.parquet")
    source.write_records(records.filter(F.col("partition") < 2), "patient-vitals", batch_id=0)
    source.write_records(records.filter(F.col("partition") >= 2), "patient-vitals", batch_id=1)
    gauges.start_latest_vitals(spark, source, f"{scratch}/gauge", f"{scratch}/ck").awaitTermination()
    got = gauges.read_gauge(spark, f"{scratch}/gauge", gauges.VITAL_LABELS, "value")
    want = batch.latest_vitals(decode_vital_messages(records))
    assert rows(got.collect()) == rows(want.select(*gauges.VITAL_LABELS, "value").collect())


def test_trend_fan_out_restart_emits_no_window_twice(spark, medium, scratch):
    from carelake.functions.text import normalize_label
    from carelake.operators import serving as decoding, trends
    from carelake.streaming import admissions as live

    records = spark.read.parquet(f"{medium}/admission_messages.parquet")
    cut = records.selectExpr("percentile_approx(unix_micros(timestamp), 0.5)").first()[0]
    early = records.filter(F.unix_micros("timestamp") <= cut)
    late = records.filter(F.unix_micros("timestamp") > cut)

    def run(source_root, sink_root, ck, batches):
        source, sink = FileTopics(source_root), FileTopics(sink_root)
        for i, part in enumerate(batches):
            source.write_records(part, "patient-admissions", batch_id=i)
            for q in live.publish_admission_outputs(spark, source, sink, ck, trigger=None).values():
                q.awaitTermination()
        return decoding.decode_published(sink.read(spark, list(live.TREND_TOPICS) + [live.ANOMALY_TOPIC]))

    two_runs = run(f"{scratch}/a/in", f"{scratch}/a/out", f"{scratch}/a/ck", [early, late])
    keys = two_runs.filter(F.col("topic") != live.ANOMALY_TOPIC).groupBy("topic", "time_window", "label").count()
    assert keys.filter(F.col("count") > 1).count() == 0
    # The second run judges its messages by the watermark the first one left.
    ended = F.col("ADMITTIME") - F.expr("make_dt_interval(0, 0, 0, unix_seconds(ADMITTIME) % 600 - 600)")
    first, second = (trends.decode_admission_messages(part).filter("NOT malformed AND ADMITTIME IS NOT NULL")
                     for part in (early, late))
    latest = [part.agg(F.max("ADMITTIME")).first()[0] - dt.timedelta(minutes=10) for part in (first, second)]
    kept = first.unionByName(second.filter(ended > latest[0])).filter(ended <= max(latest))
    for topic, key in live.TREND_TOPICS.items():
        got = two_runs.filter(F.col("topic") == topic).select("time_window", "label", "total_admissions")
        want = rows(trends.window_counts(kept, normalize_label(key), "label").collect())
        assert want and rows(got.collect()) == want
    anomalies = two_runs.filter(F.col("topic") == live.ANOMALY_TOPIC)
    flagged = spark.read.parquet(f"{medium}/admission_messages.parquet")
    assert anomalies.count() == trends.flagged_admissions(trends.decode_admission_messages(flagged)).count()


def test_published_gauge_streams_equal_batch(spark, medium, scratch):
    from carelake.operators import serving as batch
    from carelake.streaming import serving as gauges

    source = FileTopics(f"{scratch}/in")
    published = spark.read.parquet(f"{medium}/published_messages.parquet")
    for topic in ("readmission-anomalies", "abnormal-vital-sign", "admission-trends"):
        source.write_records(published, topic)
    gauges.start_latest_anomalies(spark, source, f"{scratch}/anom", f"{scratch}/ck1").awaitTermination()
    got = gauges.read_gauge(spark, f"{scratch}/anom", ["hadm_id", "time_window"], "readmission")
    assert rows(got.collect()) == rows(batch.latest_anomalies(published).collect())
    gauges.start_alert_series(spark, source, f"{scratch}/series", f"{scratch}/ck2").awaitTermination()
    series = gauges.read_alert_series(spark, f"{scratch}/series")
    assert rows(series.collect()) == rows(batch.alert_series(published).collect())
    gauges.start_latest_admission_counts(spark, source, f"{scratch}/counts", f"{scratch}/ck3").awaitTermination()
    counts = gauges.read_gauge(spark, f"{scratch}/counts", ["admission_type", "time_window"], "total_admissions")
    assert rows(counts.collect()) == rows(batch.latest_admission_counts(published).collect())


def test_typed_stream_readers(spark, small, scratch):
    from carelake.sources import messages as readers
    from carelake.streaming import admissions as live

    source = FileTopics(f"{scratch}/in")
    source.write_records(spark.read.parquet(f"{small}/vitals_messages.parquet"), "patient-vitals")
    source.write_records(spark.read.parquet(f"{small}/admission_messages.parquet"), "patient-admissions")
    vitals_stream = readers.read_vitals_stream(spark, source)
    assert vitals_stream.isStreaming and "malformed" in vitals_stream.columns
    short = readers.read_admissions_stream(spark, source, start="earliest")
    assert "DIAGNOSIS" not in short.columns and "ADMISSION_TYPE" in short.columns
    timed = live.timed_admissions(source.read_stream(spark, ["patient-admissions"]))
    q = (live.location_trends(timed).writeStream.outputMode("append").format("memory")
         .queryName("loc_trends_stream").option("checkpointLocation", f"{scratch}/ck")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.table("loc_trends_stream").count() > 0
    assert live.dropped_by_watermark(q) >= 0


def test_index_and_one_hot(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a",), ("c",), ("a",), ("b",)], "g string")
    indexed = features.index_categories(df, ["g"])
    order = {r.g: r.g_index for r in indexed.collect()}
    assert order == {"a": 0.0, "b": 1.0, "c": 2.0}
    encoded = features.one_hot(indexed, ["g"])
    sizes = {len(r.g_encoded.toArray()) for r in encoded.collect()}
    assert sizes == {3}


def test_minute_trend_stream_runs_and_keeps_raw_spellings(spark, scratch):
    from carelake.operators import serving as decoding
    from carelake.streaming import admissions as live

    # Admission messages made up for the test: two spellings of one type in one minute.
    rows = []
    for i, (t, kind) in enumerate([("2150-01-01 10:00:10", "EMERGENCY"), ("2150-01-01 10:00:20", " emergency "),
                                   ("2150-01-01 10:05:00", "URGENT")]):
        payload = {"HADM_ID": i, "ADMITTIME": t, "HOSPITAL_EXPIRE_FLAG": 0, "ADMISSION_TYPE": kind}
        rows.append(("patient-admissions", 0, i, dt.datetime(2026, 3, 1, 0, 0, i), json.dumps(payload).encode()))
    records = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, "
                                          "value binary")
    source, sink = FileTopics(f"{scratch}/in"), FileTopics(f"{scratch}/out")
    source.write_records(records, "patient-admissions")
    live.publish_minute_trends(spark, source, sink, f"{scratch}/ck").awaitTermination()
    got = sorted((r.time_window, r.label, r.total_admissions)
                 for r in decoding.decode_published(sink.read(spark, "admission-trends")).collect())
    window = dt.datetime(2150, 1, 1, 10, 0)
    assert got == [(window, "EMERGENCY", 1), (window, "EMERGENCY", 1)]
