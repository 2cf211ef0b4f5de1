"""Every job that has a DuckDB statement of its result matches it, on the
small tables and on the odd copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from carelake.plans import  statistics

from tests.oracle import connect, rows


def test_ordered_reports_keep_their_order(spark, small):
    got = statistics.diagnosis_frequency(spark, small).collect()
    counts = [r["count"] for r in got]
    assert counts == sorted(counts, reverse=True)
    want = connect(small).execute(statistics.DIAGNOSIS_FREQUENCY_SQL).fetchall()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_top_k_is_a_prefix(spark, small):
    full = statistics.los_by_diagnosis(spark, small).collect()
    top = statistics.top_diagnoses_by_mean_los(spark, small, k=20).collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in full[:20]]


def test_median_stay_lies_in_its_rank_band(spark, medium):
    median = statistics.median_los(spark, medium).first()[0]
    stays = sorted(r[0] for r in connect(medium).execute("""
        SELECT date_diff('day', CAST(timezone('UTC', ADMITTIME) AS DATE), CAST(timezone('UTC', DISCHTIME) AS DATE))
        FROM (SELECT DISTINCT * FROM admissions) WHERE ADMITTIME IS NOT NULL AND DISCHTIME IS NOT NULL""").fetchall())
    assert stays[int(0.49 * len(stays))] <= median <= stays[int(0.51 * len(stays))]


def test_preview_shows_stored_rows(spark, small):
    stored = rows(spark.read.parquet(f"{small}/admissions.parquet").collect())
    shown = statistics.preview_admissions(spark, small, n=7)
    assert shown.count() == 7 and all(r in stored for r in rows(shown.collect()))
