"""Curated clinical warehouse: cleaned tables, joins and the summaries built on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import dates
from carelake.operators import joins, prepare, reports
from carelake.plans.common import SQL_CALENDAR_DAYS, SQL_ELAPSED_DAYS, distinct, raw
from carelake.session import scratch_dir, shuffle_partitions
from carelake.sinks.files import read_summary_tsv, write_bucketed, write_csv, write_summary_tsv
from carelake.sources.tables import external_table

# DuckDB fragments for the cleaned tables.
_CLEAN_ADMISSIONS_SQL = f"""
SELECT *, {SQL_ELAPSED_DAYS} AS LOS, {SQL_CALENDAR_DAYS} AS LENGTH_OF_STAY
FROM (SELECT DISTINCT * FROM admissions)
WHERE HADM_ID IS NOT NULL AND SUBJECT_ID IS NOT NULL AND ADMITTIME IS NOT NULL AND DISCHTIME IS NOT NULL
"""
_CLEAN_DIAGNOSES_SQL = (
    "SELECT DISTINCT * FROM diagnoses_icd WHERE HADM_ID IS NOT NULL AND ICD9_CODE IS NOT NULL"
)
_UTC_DOB = "CAST(timezone('UTC', DOB) AS DATE)"
_UTC_END = "CAST(timezone('UTC', coalesce(DOD, TIMESTAMPTZ '2152-01-01 00:00:00+00')) AS DATE)"
_CLEAN_PATIENTS_SQL = f"""
SELECT *, CAST(year({_UTC_END}) - year({_UTC_DOB})
   - CASE WHEN month({_UTC_END}) < month({_UTC_DOB})
            OR (month({_UTC_END}) = month({_UTC_DOB}) AND day({_UTC_END}) < day({_UTC_DOB}))
          THEN 1 ELSE 0 END AS INTEGER) AS AGE
FROM (SELECT DISTINCT * FROM patients) WHERE SUBJECT_ID IS NOT NULL AND DOB IS NOT NULL
"""


def clean_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Stays with keys and both times, plus elapsed and calendar stay lengths."""
    return prepare.clean_admissions(raw(spark, folder, "admissions"))


CLEAN_ADMISSIONS_SQL = _CLEAN_ADMISSIONS_SQL


def clean_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnosis rows with a stay and a code kept as exact text."""
    return prepare.clean_diagnoses(raw(spark, folder, "diagnoses_icd"))


CLEAN_DIAGNOSES_SQL = _CLEAN_DIAGNOSES_SQL


def clean_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Patients with an age in completed years (at death, else on 2152-01-01)."""
    return prepare.clean_patients(raw(spark, folder, "patients"))


CLEAN_PATIENTS_SQL = _CLEAN_PATIENTS_SQL


def clean_icustays(spark: SparkSession, folder: str) -> DataFrame:
    """ICU stays with keys and both times, plus whole elapsed ICU days."""
    return prepare.clean_icustays(raw(spark, folder, "icustays"))


CLEAN_ICUSTAYS_SQL = """
SELECT *, floor((epoch_us(OUTTIME) - epoch_us(INTIME)) / 86400000000.0)::DOUBLE AS ICU_LOS
FROM (SELECT DISTINCT * FROM icustays)
WHERE ICUSTAY_ID IS NOT NULL AND HADM_ID IS NOT NULL AND SUBJECT_ID IS NOT NULL
  AND INTIME IS NOT NULL AND OUTTIME IS NOT NULL
"""


def admission_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned diagnosis row paired with its cleaned stay.

    Both sides are narrowed to the columns the pairs carry before copies are
    removed, so the scans read only those columns and de-duplication hashes
    short rows.
    """
    adm = raw(spark, folder, "admissions").select("ROW_ID", "SUBJECT_ID", "HADM_ID", "ADMITTIME", "DISCHTIME")
    dx = raw(spark, folder, "diagnoses_icd").select("ROW_ID", "HADM_ID", "SEQ_NUM", "ICD9_CODE")
    return joins.admission_diagnoses(prepare.clean_admissions(adm, whole_row=True),
                                     prepare.clean_diagnoses(dx, whole_row=True))


ADMISSION_DIAGNOSES_SQL = f"""
SELECT d.ROW_ID AS DX_ROW_ID, a.ROW_ID AS ADM_ROW_ID, d.HADM_ID, d.SEQ_NUM, d.ICD9_CODE, a.LOS
FROM ({_CLEAN_DIAGNOSES_SQL}) d JOIN ({_CLEAN_ADMISSIONS_SQL}) a ON d.HADM_ID = a.HADM_ID
"""


def avg_los_by_icd9(spark: SparkSession, folder: str) -> DataFrame:
    """Mean elapsed stay of the stays carrying each ICD-9 code."""
    return reports.avg_los_by_icd9(admission_diagnoses(spark, folder))


AVG_LOS_BY_ICD9_SQL = f"""
SELECT d.ICD9_CODE, avg(a.LOS)::DOUBLE AS avg_length_of_stay
FROM ({_CLEAN_DIAGNOSES_SQL}) d JOIN ({_CLEAN_ADMISSIONS_SQL}) a ON d.HADM_ID = a.HADM_ID
GROUP BY d.ICD9_CODE
"""


def patient_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned stay paired with its cleaned patient."""
    return joins.patient_admissions(clean_patients(spark, folder), clean_admissions(spark, folder))


PATIENT_ADMISSIONS_SQL = f"""
SELECT p.ROW_ID AS PATIENT_ROW_ID, a.ROW_ID AS ADM_ROW_ID, a.SUBJECT_ID, p.GENDER, p.AGE,
       a.HADM_ID, a.ADMITTIME, a.DISCHTIME, a.DEATHTIME
FROM ({_CLEAN_ADMISSIONS_SQL}) a JOIN ({_CLEAN_PATIENTS_SQL}) p ON a.SUBJECT_ID = p.SUBJECT_ID
"""


def mortality_by_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions and in-hospital deaths per gender and age, with the rate."""
    return reports.mortality_by_demographics(patient_admissions(spark, folder))


MORTALITY_BY_DEMOGRAPHICS_SQL = f"""
SELECT p.GENDER, p.AGE, count(*) AS total_patients,
       count(*) FILTER (WHERE a.DISCHTIME IS NOT NULL AND a.DEATHTIME IS NOT NULL) AS deceased_patients,
       (count(*) FILTER (WHERE a.DISCHTIME IS NOT NULL AND a.DEATHTIME IS NOT NULL))::DOUBLE / count(*)
         AS mortality_rate
FROM ({_CLEAN_ADMISSIONS_SQL}) a JOIN ({_CLEAN_PATIENTS_SQL}) p ON a.SUBJECT_ID = p.SUBJECT_ID
GROUP BY p.GENDER, p.AGE
"""


def admissions_with_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Every stay with the patient's demographic columns; stays without a patient kept."""
    return joins.with_demographics(distinct(spark, folder, "admissions"), distinct(spark, folder, "patients"))


ADMISSIONS_WITH_DEMOGRAPHICS_SQL = """
SELECT a.*, p.ROW_ID AS PATIENT_ROW_ID, p.GENDER, p.DOB, p.DOD, p.EXPIRE_FLAG
FROM (SELECT DISTINCT * FROM admissions) a
LEFT JOIN (SELECT DISTINCT * FROM patients) p ON a.SUBJECT_ID = p.SUBJECT_ID
"""


def age_definitions(spark: SparkSession, folder: str, as_of=prepare.DEFAULT_AS_OF) -> DataFrame:
    """The three age definitions side by side for every stay of a known patient."""
    adm = distinct(spark, folder, "admissions").select(
        F.col("ROW_ID").alias("ADM_ROW_ID"), "SUBJECT_ID", "ADMITTIME")
    pat = distinct(spark, folder, "patients").select("SUBJECT_ID", "DOB", "DOD")
    end = F.coalesce(F.col("DOD"), prepare._as_of_literal(as_of))
    return adm.join(pat, "SUBJECT_ID", "inner").select(
        "ADM_ROW_ID", "SUBJECT_ID",
        dates.age_completed("DOB", end).alias("age_completed"),
        dates.age_julian("DOB", "DOD").alias("age_julian"),
        dates.age_at_admission("DOB", "ADMITTIME").alias("age_at_admission"),
    )


AGE_DEFINITIONS_SQL = f"""
SELECT a.ROW_ID AS ADM_ROW_ID, a.SUBJECT_ID, p.AGE AS age_completed,
       trunc((epoch_us(p.DOD) - epoch_us(p.DOB)) / 1000000.0 / 31557600)::INTEGER AS age_julian,
       date_diff('day', {_UTC_DOB}, CAST(timezone('UTC', ADMITTIME) AS DATE)) / 365.0::DOUBLE AS age_at_admission
FROM (SELECT DISTINCT * FROM admissions) a JOIN ({_CLEAN_PATIENTS_SQL}) p ON a.SUBJECT_ID = p.SUBJECT_ID
"""


def icu_readmitted_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Number of patients with more than one cleaned ICU stay."""
    return reports.icu_readmitted_patients(clean_icustays(spark, folder))


ICU_READMITTED_PATIENTS_SQL = f"""
SELECT count(*) FILTER (WHERE n > 1) AS readmission_count
FROM (SELECT SUBJECT_ID, count(*) AS n FROM ({CLEAN_ICUSTAYS_SQL}) GROUP BY SUBJECT_ID)
"""


def average_age_report(pat: DataFrame, path: str | None = None) -> DataFrame:
    """Mean age; when ``path`` is given the ``average_age<TAB>value`` line is written there."""
    result = reports.average_age(pat)
    if path:
        write_summary_tsv(result.select(F.lit("average_age").alias("key"), "average_age"), path)
    return result


def average_age(spark: SparkSession, folder: str) -> DataFrame:
    """Mean age over the cleaned patients, also written as a key and value line."""
    pat = clean_patients(spark, folder)
    path = scratch_dir(spark, "average_age_tsv")
    average_age_report(pat, path)
    return read_summary_tsv(spark, path, "key", "string", "average_age", "double").select("average_age")


AVERAGE_AGE_SQL = f"SELECT avg(AGE)::DOUBLE AS average_age FROM ({_CLEAN_PATIENTS_SQL}) HAVING count(AGE) > 0"


def avg_elapsed_los_by_diagnosis(spark: SparkSession, folder: str, by: str = "DIAGNOSIS") -> DataFrame:
    """Mean elapsed days per non-empty diagnosis text, also written as key/value lines."""
    present = F.col("ADMITTIME").isNotNull() & F.col("DISCHTIME").isNotNull() & (F.col(by) != F.lit(""))
    result = reports.avg_elapsed_los(distinct(spark, folder, "admissions", present), by)
    write_summary_tsv(result, scratch_dir(spark, "avg_elapsed_los_tsv"))
    return result


AVG_ELAPSED_LOS_BY_DIAGNOSIS_SQL = f"""
SELECT DIAGNOSIS, avg({SQL_ELAPSED_DAYS})::DOUBLE AS avg_elapsed_days
FROM (SELECT DISTINCT * FROM admissions)
WHERE ADMITTIME IS NOT NULL AND DISCHTIME IS NOT NULL AND DIAGNOSIS IS NOT NULL AND DIAGNOSIS <> ''
GROUP BY DIAGNOSIS
"""


def admission_visit_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Patients per number of hospital stays, also written as ``visits<TAB>patients`` lines."""
    result = reports.visit_count_histogram(raw(spark, folder, "admissions"), "HADM_ID")
    path = scratch_dir(spark, "admission_visits_tsv")
    write_summary_tsv(result, path)
    return read_summary_tsv(spark, path, "visits", "long", "patients", "long")


ADMISSION_VISIT_HISTOGRAM_SQL = """
SELECT visits, count(*) AS patients FROM (
  SELECT SUBJECT_ID, count(DISTINCT HADM_ID) AS visits FROM admissions
  WHERE SUBJECT_ID IS NOT NULL GROUP BY SUBJECT_ID) GROUP BY visits
"""


def icu_visit_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Patients per number of ICU stays (all ICU rows, open stays included)."""
    return reports.visit_count_histogram(raw(spark, folder, "icustays"), "ICUSTAY_ID")


ICU_VISIT_HISTOGRAM_SQL = """
SELECT visits, count(*) AS patients FROM (
  SELECT SUBJECT_ID, count(DISTINCT ICUSTAY_ID) AS visits FROM icustays
  WHERE SUBJECT_ID IS NOT NULL GROUP BY SUBJECT_ID) GROUP BY visits
"""

# Columns declared by the catalog table over each curated Parquet folder.
CATALOG_COLUMNS = {
    "patients": "SUBJECT_ID BIGINT, GENDER STRING, DOB TIMESTAMP, DOD TIMESTAMP, AGE INT",
    "admissions": ("HADM_ID BIGINT, SUBJECT_ID BIGINT, ADMITTIME TIMESTAMP, DISCHTIME TIMESTAMP, "
                   "DEATHTIME TIMESTAMP, LOS INT"),
    "diagnoses_icd": "HADM_ID BIGINT, SEQ_NUM INT, ICD9_CODE STRING",
    "icustays": ("ICUSTAY_ID BIGINT, HADM_ID BIGINT, SUBJECT_ID BIGINT, INTIME TIMESTAMP, "
                 "OUTTIME TIMESTAMP, ICU_LOS DOUBLE"),
}


# The column that each curated table is cut by: the one it is joined on most.
BUCKET_KEYS = {"patients": "SUBJECT_ID", "admissions": "HADM_ID", "diagnoses_icd": "HADM_ID", "icustays": "HADM_ID"}


def build_warehouse(spark: SparkSession, folder: str, out: str, database: str = "carelake_curated",
                    buckets: int | None = None) -> DataFrame:
    """Clean the four extracts, write each as Parquet and CSV under ``out`` (replacing
    earlier output), declare a catalog table over each Parquet folder, and return
    the row count written per table.

    The Parquet tables are cut into ``buckets`` by :data:`BUCKET_KEYS` (by default as
    many as the session has shuffle partitions), so joins of stays with their
    diagnoses or ICU stays shuffle nothing, and joins with patients only the stays.
    """
    cleaners = {
        "patients": clean_patients,
        "admissions": clean_admissions,
        "diagnoses_icd": clean_diagnoses,
        "icustays": clean_icustays,
    }
    buckets = buckets or shuffle_partitions(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{out}/catalog'")
    counts = []
    for name, clean in cleaners.items():
        table, path, key = f"{database}.{name}", f"{out}/parquet/{name}", BUCKET_KEYS[name]
        write_bucketed(clean(spark, folder), path, key, buckets, table)
        write_csv(spark.table(table), f"{out}/csv/{name}")
        # declared again with the columns that users of the catalog rely on
        spark.sql(f"DROP TABLE {table}")
        curated = external_table(spark, table, path, CATALOG_COLUMNS[name], key, buckets)
        counts.append(curated.agg(F.count("*").alias("rows_written")).select(F.lit(name).alias("table_name"), "rows_written"))
    return reduce(DataFrame.unionByName, counts)


def curated_avg_los_by_icd9(spark: SparkSession, database: str = "carelake_curated") -> DataFrame:
    """:func:`avg_los_by_icd9` from the curated warehouse, whose buckets meet without a shuffle."""
    stays = spark.table(f"{database}.admissions").select("HADM_ID", "LOS")
    return reports.avg_los_by_icd9(spark.table(f"{database}.diagnoses_icd").join(stays, "HADM_ID"))


def curated_mortality_by_demographics(spark: SparkSession, database: str = "carelake_curated") -> DataFrame:
    """:func:`mortality_by_demographics` from the curated warehouse; only the stays are shuffled."""
    patients = spark.table(f"{database}.patients").select("SUBJECT_ID", "GENDER", "AGE")
    return reports.mortality_by_demographics(spark.table(f"{database}.admissions").join(patients, "SUBJECT_ID"))


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the curated warehouse under the shared checkpoint folder."""
    return build_warehouse(spark, folder, scratch_dir(spark, "warehouse"))


WAREHOUSE_BUILD_SQL = f"""
SELECT 'patients' AS table_name, count(*) AS rows_written FROM ({_CLEAN_PATIENTS_SQL})
UNION ALL SELECT 'admissions', count(*) FROM ({_CLEAN_ADMISSIONS_SQL})
UNION ALL SELECT 'diagnoses_icd', count(*) FROM ({_CLEAN_DIAGNOSES_SQL})
UNION ALL SELECT 'icustays', count(*) FROM ({CLEAN_ICUSTAYS_SQL})
"""


def icu_los_by_careunit(spark: SparkSession, folder: str) -> DataFrame:
    """ICU stays and elapsed ICU length of stay per first care unit, from the cleaned ICU stays."""
    icu = clean_icustays(spark, folder)
    return icu.groupBy("FIRST_CAREUNIT").agg(
        F.count(F.lit(1)).alias("icu_stays"),
        F.avg("ICU_LOS").alias("avg_icu_los"),
        F.min("ICU_LOS").alias("min_icu_los"),
        F.max("ICU_LOS").alias("max_icu_los"),
    )


ICU_LOS_BY_CAREUNIT_SQL = f"""
SELECT FIRST_CAREUNIT, count(*) AS icu_stays, avg(ICU_LOS)::DOUBLE AS avg_icu_los,
       min(ICU_LOS) AS min_icu_los, max(ICU_LOS) AS max_icu_los
FROM ({CLEAN_ICUSTAYS_SQL}) GROUP BY FIRST_CAREUNIT
"""
