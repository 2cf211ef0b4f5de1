"""Vital-sign decoding, thresholds and alert windows on hand-made messages."""

from __future__ import annotations

import datetime as dt

from carelake.operators import vitals

from tests.oracle import rows

# Messages made up for the test, including malformed ones.
MESSAGES = [
    '{"subject_id": 1, "icustay_id": 10, "charttime": "2150-01-01 10:01:00", "vital_sign": 220045, "value": 59, "unit": "bpm"}',
    '{"subject_id": 1, "icustay_id": 10, "charttime": "2150-01-01 10:02:00", "vital_sign": 220045, "value": 60, "unit": "bpm"}',
    '{"subject_id": 1, "icustay_id": 10, "charttime": "2150-01-01T10:03:00.000Z", "vital_sign": 220045, "value": 101, "unit": "bpm"}',
    '{"subject_id": 1, "icustay_id": null, "charttime": "2150-01-01 10:04:00", "vital_sign": 220045, "value": NaN, "unit": "bpm"}',
    '{"subject_id": 1, "icustay_id": 10, "charttime": "2150-01-01 10:04:00", "vital_sign": 220277, "value": 89, "unit": "%"}',
    '{"subject_id": 1, "icustay_id": 10, "charttime": "2150-01-01 10:04:30", "vital_sign": 220277, "value": 90, "unit": "%"}',
    '{"subject_id": 1, "icustay_id": 10, "charttime": "2150-01-01 10:06:00", "vital_sign": 223762, "value": 38.5, "unit": "?C"}',
    '{"subject_id": 1, "icustay_id": 10, "charttime": "2150-01-01 10:07:00", "vital_sign": 223762, "value": 38, "unit": "?C"}',
    '{"subject_id": 1, "icustay_id": 10, "charttime": "2150-01-01 10:07:00", "vital_sign": 229999, "value": 5, "unit": null}',
    '{"subject_id": 1, "icustay_id": 10, "charttime": "2150-01-01 10:08:00", "vital_sign": 220045, "value": "142.0", "unit": "bpm"}',
    '{"subject_id": 1, "icustay_id": 10, "charttime": "2150-0',
    '{"subject_id": 1, "icustay_id": 10, "charttime": "yesterday", "vital_sign": 220045, "value": 50, "unit": "bpm"}',
    '{"subject_id": 1, "vital_sign": 220045, "value": 40}',
]


def _records(spark):
    rows = [("patient-vitals", 0, i, dt.datetime(2026, 3, 1, 0, 0, i), m.encode()) for i, m in enumerate(MESSAGES)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value binary")


def _items(spark):
    return spark.createDataFrame(
        [(220045, "Heart Rate", "HR"), (220277, "O2 saturation", "SpO2"), (223762, None, "Temperature C")],
        "ITEMID bigint, LABEL string, ABBREVIATION string")


def test_decode_marks_malformed(spark):
    decoded = vitals.decode_vital_messages(_records(spark)).orderBy("offset").collect()
    assert [r.malformed for r in decoded] == [False] * 9 + [True, True, True, False]
    assert decoded[2].charttime == dt.datetime(2150, 1, 1, 10, 3)
    assert decoded[3].icustay_id is None and decoded[3].value != decoded[3].value
    assert all(r.subject_id is None for r in decoded[9:12])
    assert decoded[12].charttime is None and decoded[12].value == 40.0


def test_alert_rules(spark):
    enriched = vitals.enriched_vitals(vitals.decode_vital_messages(_records(spark)), _items(spark))
    alerts = {r.offset: r.alert for r in vitals.classify_vitals(enriched).collect()}
    assert alerts[0] == "Heart Rate - Abnormal" and alerts[1] is None and alerts[2] == "Heart Rate - Abnormal"
    assert alerts[3] is None
    assert alerts[4] == "O2 saturation - Low" and alerts[5] is None
    assert alerts[6] == "Abnormal" and alerts[7] is None
    assert 8 not in alerts
    with_nan = {r.offset: r.alert for r in vitals.classify_vitals(enriched, nan_alerts=True).collect()}
    assert with_nan[3] == "Heart Rate - Abnormal"


def test_alert_windows(spark):
    enriched = vitals.enriched_vitals(vitals.decode_vital_messages(_records(spark)), _items(spark))
    windows = vitals.alert_windows(vitals.abnormal_readings(vitals.classify_vitals(enriched)))
    got = {(r.window_start.minute, r.vital_sign): (r.alerts_summary, r.alert_count) for r in windows.collect()}
    assert got == {
        (0, 220045): ("Heart Rate - Abnormal, Heart Rate - Abnormal", 2),
        (0, 220277): ("O2 saturation - Low", 1),
        (5, 223762): ("Abnormal", 1),
    }


def test_enrich_broadcasts_the_dictionary(spark, small):
    items = spark.read.parquet(f"{small}/d_items.parquet")
    enriched = vitals.enriched_vitals(vitals.decode_vital_messages(_records(spark)), items)
    plan = enriched._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_chart_readings_keep_null_values(spark):
    df = spark.createDataFrame([(1, 2, dt.datetime(2150, 1, 1), 220045, None, "bpm")],
                               "SUBJECT_ID bigint, ICUSTAY_ID bigint, CHARTTIME timestamp, ITEMID bigint, "
                               "VALUENUM double, VALUEUOM string")
    r = vitals.chart_readings(df).first()
    assert r.value is None
    assert dict(vitals.chart_readings(df).dtypes)["value"] == "float"
