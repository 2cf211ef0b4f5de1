"""The range-split patient ordering equals plain window functions, also when
one patient holds a large share of all stays."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake.functions import dates
from carelake.operators.readmissions import patient_order, patient_sequence


def _by_window(adm):
    w = patient_order()
    return adm.select(
        "ROW_ID",
        (F.row_number().over(w) - 1).cast("int").alias("NUM_PREV_ADMISSIONS"),
        F.lag(dates.utc_date("ADMITTIME")).over(w).alias("PREV_ADMIT_DATE"),
        F.lead(dates.utc_date("ADMITTIME")).over(w).alias("NEXT_ADMIT_DATE"),
    )


@pytest.mark.parametrize("ranges", [1, 3, 17])
def test_sequence_equals_window(spark, medium, ranges):
    adm = spark.read.parquet(f"{medium}/admissions.parquet").dropDuplicates(["ROW_ID"])
    got = patient_sequence(adm, ranges).select("ROW_ID", "NUM_PREV_ADMISSIONS", "PREV_ADMIT_DATE",
                                                "NEXT_ADMIT_DATE")
    assert sorted(got.collect()) == sorted(_by_window(adm).collect())


def test_hot_patient_is_split(spark):
    # Stays made up for the test: patient 1 holds most rows, some times repeat or are null.
    base = dt.datetime(2150, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, 1, 1000 + i % 7, base + dt.timedelta(days=i // 3) if i % 11 else None) for i in range(300)]
    rows += [(300 + i, 2 + i % 5, 5000 + i, base + dt.timedelta(days=i)) for i in range(60)]
    adm = spark.createDataFrame(rows, "ROW_ID bigint, SUBJECT_ID bigint, HADM_ID bigint, ADMITTIME timestamp")
    got = patient_sequence(adm, ranges=8).select("ROW_ID", "NUM_PREV_ADMISSIONS", "PREV_ADMIT_DATE",
                                                  "NEXT_ADMIT_DATE")
    assert sorted(got.collect()) == sorted(_by_window(adm).collect())
