"""Aggregate reports over hospital and ICU stays.

Every report is a single aggregation pass: Spark computes partial aggregates
on each input partition before the shuffle, so a hot grouping key (one
admission type holding most stays) costs one small partial row per partition,
not a skewed reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import dates


def total_admissions(adm: DataFrame) -> DataFrame:
    return adm.agg(F.count(F.lit(1)).alias("total_admissions"))


def unique_patients(adm: DataFrame) -> DataFrame:
    """Distinct SUBJECT_IDs; a null counts as one more value."""
    return adm.agg(
        (F.count_distinct("SUBJECT_ID")
         + F.max(F.col("SUBJECT_ID").isNull().cast("int")).cast("long")).alias("unique_patients")
    ).select(F.coalesce("unique_patients", F.lit(0)).cast("long").alias("unique_patients"))


def admission_types(adm: DataFrame) -> DataFrame:
    return adm.select("ADMISSION_TYPE").distinct()


def count_by(df: DataFrame, key: str, count_name: str = "count") -> DataFrame:
    """Rows per exact value of ``key`` (null is its own group)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))


def count_by_type(adm: DataFrame) -> DataFrame:
    return count_by(adm, "ADMISSION_TYPE", "ADMISSION_COUNT")


def order_report(df: DataFrame, by: str, key: str) -> DataFrame:
    """Sort a report by ``by`` descending (nulls last), ties by ``key`` ascending, nulls last."""
    return df.orderBy(F.col(by).desc_nulls_last(), F.col(key).asc_nulls_last())


def top_k(df: DataFrame, by: str, key: str, k: int = 20) -> DataFrame:
    """The first ``k`` rows of the sorted report (Spark plans a bounded top-k sort)."""
    return order_report(df, by, key).limit(k)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows."""
    return df.limit(n)


def frequency(adm: DataFrame, key: str) -> DataFrame:
    """Stays per value of ``key``, most common first."""
    return order_report(count_by(adm, key, "count"), "count", key)


def with_calendar_los(adm: DataFrame) -> DataFrame:
    if "LENGTH_OF_STAY" in adm.columns:
        return adm
    return adm.withColumn("LENGTH_OF_STAY", dates.calendar_days("ADMITTIME", "DISCHTIME"))


def los_summary(adm: DataFrame) -> DataFrame:
    """Shortest, longest and mean calendar stay in one pass."""
    los = F.col("LENGTH_OF_STAY")
    return with_calendar_los(adm).agg(
        F.min(los).alias("min_length_of_stay"),
        F.max(los).alias("max_length_of_stay"),
        F.avg(los).cast("double").alias("avg_length_of_stay"),
    )


def median_los(adm: DataFrame, rel_error: float = 0.01) -> DataFrame:
    """Approximate median calendar stay: an observed value within ``rel_error`` of rank."""
    accuracy = max(1, int(round(1.0 / rel_error)))
    return with_calendar_los(adm).agg(
        F.percentile_approx("LENGTH_OF_STAY", 0.5, accuracy).cast("double").alias("median_length_of_stay")
    )


def los_by(adm: DataFrame, key: str) -> DataFrame:
    """Mean, shortest and longest calendar stay per exact value of ``key``."""
    los = F.col("LENGTH_OF_STAY")
    return with_calendar_los(adm).groupBy(key).agg(
        F.avg(los).cast("double").alias("AVG_LOS"),
        F.min(los).alias("MIN_LOS"),
        F.max(los).alias("MAX_LOS"),
    )


def los_by_type(adm: DataFrame) -> DataFrame:
    return los_by(adm, "ADMISSION_TYPE")


def los_by_insurance(adm: DataFrame) -> DataFrame:
    return los_by(adm, "INSURANCE")


def los_by_diagnosis(adm: DataFrame) -> DataFrame:
    """Per diagnosis text, longest mean first."""
    return order_report(los_by(adm, "DIAGNOSIS"), "AVG_LOS", "DIAGNOSIS")


def mortality_rate(adm: DataFrame) -> DataFrame:
    deaths = F.count_if(F.col("HOSPITAL_EXPIRE_FLAG") == 1)
    return adm.agg(F.count(F.lit(1)).alias("admissions"), deaths.alias("deaths")).select(
        "admissions", "deaths",
        F.try_divide(F.col("deaths").cast("double"), F.col("admissions")).alias("mortality_rate"),
    )


def avg_los_by_icd9(pairs: DataFrame) -> DataFrame:
    """Mean elapsed LOS per ICD-9 code over (diagnosis, admission) pairs."""
    return pairs.groupBy("ICD9_CODE").agg(F.avg("LOS").cast("double").alias("avg_length_of_stay"))


def mortality_by_demographics(pairs: DataFrame) -> DataFrame:
    """Admissions and deaths (both DISCHTIME and DEATHTIME present) per GENDER and AGE."""
    dead: Column = F.col("DISCHTIME").isNotNull() & F.col("DEATHTIME").isNotNull()
    return pairs.groupBy("GENDER", "AGE").agg(
        F.count(F.lit(1)).alias("total_patients"),
        F.count_if(dead).alias("deceased_patients"),
    ).withColumn("mortality_rate", F.col("deceased_patients") / F.col("total_patients"))


def icu_readmitted_patients(icu: DataFrame) -> DataFrame:
    """Number of patients with two or more ICU-stay rows."""
    per_patient = icu.groupBy("SUBJECT_ID").agg(F.count(F.lit(1)).alias("stays"))
    return per_patient.agg(F.count_if(F.col("stays") > 1).alias("readmission_count"))


def average_age(pat: DataFrame) -> DataFrame:
    """Mean AGE; no row when there is no age at all."""
    return pat.agg(F.avg("AGE").cast("double").alias("average_age")).na.drop()


def avg_elapsed_los(adm: DataFrame, by: str = "DIAGNOSIS") -> DataFrame:
    """Mean elapsed days per non-null, non-empty value of ``by``."""
    return (
        adm.filter(F.col("ADMITTIME").isNotNull() & F.col("DISCHTIME").isNotNull())
        .filter(F.col(by).isNotNull() & (F.col(by) != F.lit("")))
        .groupBy(by)
        .agg(F.avg(dates.elapsed_days("ADMITTIME", "DISCHTIME")).cast("double").alias("avg_elapsed_days"))
    )


def visit_count_histogram(df: DataFrame, item: str, subject: str = "SUBJECT_ID") -> DataFrame:
    """How many subjects have exactly 1, 2, 3... distinct ``item`` values.

    Counts are global: distinct (subject, item) pairs are formed first, then
    counted per subject, then per count.
    """
    pairs = df.filter(F.col(subject).isNotNull()).select(subject, item).distinct()
    per_subject = pairs.groupBy(subject).agg(F.count(F.col(item)).alias("visits"))
    return per_subject.groupBy("visits").agg(F.count(F.lit(1)).alias("patients")).select(
        F.col("visits").cast("long"), "patients"
    )


def class_balance(df: DataFrame, col: str) -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
