"""Training tables for the readmission classifier and the length-of-stay regression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import dates
from carelake.operators.prepare import drop_incomplete
from carelake.operators.readmissions import readmission_features

CATEGORICALS = ("INSURANCE", "LANGUAGE", "RELIGION", "MARITAL_STATUS", "ETHNICITY", "GENDER")
READMISSION_FEATURES = ("LENGTH_OF_STAY", "NUM_PREV_ADMISSIONS")
LOS_NUMERIC = ("AGE", "HOSPITAL_EXPIRE_FLAG")


def split_bucket(key: Column | str, seed: int = 42) -> Column:
    """Bucket 0..99 of a key: the first eight hex digits of md5("<seed>:<key>") modulo 100.

    The value depends on the key alone, never on row order or partitioning.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")


def with_split(df: DataFrame, key: str = "HADM_ID", seed: int = 42, train_percent: int = 70) -> DataFrame:
    """Add ``bucket`` and ``split`` (train below ``train_percent``, else test)."""
    bucket = split_bucket(key, seed)
    return df.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") < train_percent, F.lit("train")).otherwise(F.lit("test"))
    )


def readmission_dataset(adm: DataFrame, days: int = 30) -> DataFrame:
    """Stay length, earlier-stay count and the 30-day label.

    The window columns are computed over all stays first; only then are stays
    without keys or times dropped, so a dropped stay still counts as an
    earlier or next stay of its patient.
    """
    labelled = readmission_features(adm, days)
    kept = drop_incomplete(labelled, ["SUBJECT_ID", "HADM_ID", "ADMITTIME", "DISCHTIME"])
    return kept.select(
        "ROW_ID", "SUBJECT_ID", "HADM_ID",
        dates.calendar_days("ADMITTIME", "DISCHTIME").alias("LENGTH_OF_STAY"),
        "NUM_PREV_ADMISSIONS", "READMISSION",
    )


def los_dataset(adm_with_demographics: DataFrame) -> DataFrame:
    """Calendar stay, age at admission, death flag and six categories, complete rows only."""
    df = adm_with_demographics.select(
        "ROW_ID", "HADM_ID",
        dates.calendar_days("ADMITTIME", "DISCHTIME").alias("LENGTH_OF_STAY"),
        dates.age_at_admission("DOB", "ADMITTIME").alias("AGE"),
        "HOSPITAL_EXPIRE_FLAG", *CATEGORICALS,
    )
    return drop_incomplete(df, ["LENGTH_OF_STAY", "AGE", "HOSPITAL_EXPIRE_FLAG", *CATEGORICALS])


MORTALITY_FEATURES = ("heart_rate_mean", "spo2_mean", "temperature_mean", "age")


def mortality_dataset(first_day: DataFrame, icustays: DataFrame, admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Training table of the mortality classifier: each ICU stay of a known hospital stay with
    its first-day vital signs, the age at its start and whether the patient died in hospital.

    Ages stop at 90, since the births of older patients are shifted.
    """
    outcome = admissions.groupBy("HADM_ID").agg(
        F.coalesce(F.max((F.col("HOSPITAL_EXPIRE_FLAG") == 1).cast("int")), F.lit(0)).alias("died"))
    births = patients.groupBy("SUBJECT_ID").agg(F.min("DOB").alias("DOB"))
    days = F.date_diff(F.to_date("INTIME"), F.to_date("DOB"))
    return (first_day.join(icustays.select("ROW_ID", "INTIME"), "ROW_ID").join(outcome, "HADM_ID")
            .join(births, "SUBJECT_ID", "left")
            .withColumn("age", F.when(days.isNotNull(), F.least(days / F.lit(365.0), F.lit(90.0))))
            .select("ROW_ID", "ICUSTAY_ID", "HADM_ID", "died", *MORTALITY_FEATURES))
