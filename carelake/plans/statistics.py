"""Admission statistics over the raw admissions table.

Each job reads ``<folder>/admissions.parquet``, counts exact copies once and
returns one report. Reports that end in files write under the session's shared
checkpoint folder and return what was read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import prepare, reports
from carelake.plans.common import SQL_CALENDAR_DAYS, SQL_ELAPSED_DAYS, distinct, raw
from carelake.session import scratch_dir
from carelake.sinks.files import write_csv, write_csv_text
from carelake.sources import schemas
from carelake.sources.tables import read_csv_typed, read_text_fields

ADMISSION_COLUMNS = [f.name for f in schemas.ADMISSIONS.fields]


def _adm(spark: SparkSession, folder: str, where=None, columns=None) -> DataFrame:
    return distinct(spark, folder, "admissions", where, columns)


def _times(*extra: str) -> list[str]:
    """Columns a stay-length report reads: the copy key, the two times and ``extra``."""
    return ["ROW_ID", "ADMITTIME", "DISCHTIME", *extra]


def total_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Number of hospital stays."""
    return reports.total_admissions(_adm(spark, folder, columns=["ROW_ID"]))


TOTAL_ADMISSIONS_SQL = "SELECT count(*) AS total_admissions FROM (SELECT DISTINCT * FROM admissions)"


def unique_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct patients with a stay; a null id counts as one value."""
    return reports.unique_patients(raw(spark, folder, "admissions"))


UNIQUE_PATIENTS_SQL = "SELECT count(*) AS unique_patients FROM (SELECT DISTINCT SUBJECT_ID FROM admissions)"


def admission_types(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct admission types exactly as written."""
    return reports.admission_types(raw(spark, folder, "admissions"))


ADMISSION_TYPES_SQL = "SELECT DISTINCT ADMISSION_TYPE FROM admissions"


def count_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Stays per admission type as written."""
    return reports.count_by_type(_adm(spark, folder, columns=["ROW_ID", "ADMISSION_TYPE"]))


COUNT_BY_TYPE_SQL = """
SELECT ADMISSION_TYPE, count(*) AS ADMISSION_COUNT
FROM (SELECT DISTINCT * FROM admissions) GROUP BY ADMISSION_TYPE
"""


def los_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Shortest, longest and mean calendar stay."""
    return reports.los_summary(_adm(spark, folder, columns=_times()))


LOS_SUMMARY_SQL = f"""
SELECT min(los) AS min_length_of_stay, max(los) AS max_length_of_stay,
       avg(los)::DOUBLE AS avg_length_of_stay
FROM (SELECT {SQL_CALENDAR_DAYS} AS los FROM (SELECT DISTINCT * FROM admissions))
"""


def median_los(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median calendar stay, within one percent of rank."""
    return reports.median_los(_adm(spark, folder, columns=_times()))


def _los_by(key: str, order: bool = False) -> str:
    tail = f" ORDER BY AVG_LOS DESC NULLS LAST, {key} ASC NULLS LAST" if order else ""
    return f"""
SELECT {key}, avg(los)::DOUBLE AS AVG_LOS, min(los) AS MIN_LOS, max(los) AS MAX_LOS
FROM (SELECT {key}, {SQL_CALENDAR_DAYS} AS los FROM (SELECT DISTINCT * FROM admissions))
GROUP BY {key}{tail}
"""


def los_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar stay statistics per admission type as written."""
    return reports.los_by_type(_adm(spark, folder, columns=_times("ADMISSION_TYPE")))


LOS_BY_TYPE_SQL = _los_by("ADMISSION_TYPE")


def los_by_insurance(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar stay statistics per insurance type."""
    return reports.los_by_insurance(_adm(spark, folder, columns=_times("INSURANCE")))


LOS_BY_INSURANCE_SQL = _los_by("INSURANCE")


def los_by_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar stay statistics per diagnosis text, longest mean first."""
    return reports.los_by_diagnosis(_adm(spark, folder, columns=_times("DIAGNOSIS")))


LOS_BY_DIAGNOSIS_SQL = _los_by("DIAGNOSIS", order=True)


def top_diagnoses_by_mean_los(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` diagnosis texts with the longest mean calendar stay."""
    return reports.top_k(reports.los_by(_adm(spark, folder, columns=_times("DIAGNOSIS")), "DIAGNOSIS"),
                         "AVG_LOS", "DIAGNOSIS", k)


TOP_DIAGNOSES_BY_MEAN_LOS_SQL = _los_by("DIAGNOSIS", order=True) + " LIMIT 20"


def mortality_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of stays that ended in death in hospital."""
    return reports.mortality_rate(_adm(spark, folder, columns=["ROW_ID", "HOSPITAL_EXPIRE_FLAG"]))


MORTALITY_RATE_SQL = """
SELECT count(*) AS admissions, count(*) FILTER (WHERE HOSPITAL_EXPIRE_FLAG = 1) AS deaths,
       CASE WHEN count(*) > 0
            THEN (count(*) FILTER (WHERE HOSPITAL_EXPIRE_FLAG = 1))::DOUBLE / count(*) END AS mortality_rate
FROM (SELECT DISTINCT * FROM admissions)
"""


def _frequency_sql(key: str, limit: int | None = None) -> str:
    tail = f" LIMIT {limit}" if limit else ""
    return f"""
SELECT {key}, count(*) AS count FROM (SELECT DISTINCT * FROM admissions)
GROUP BY {key} ORDER BY count DESC, {key} ASC NULLS LAST{tail}
"""


def location_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Stays per admission location as written, most common first."""
    return reports.frequency(_adm(spark, folder, columns=["ROW_ID", "ADMISSION_LOCATION"]), "ADMISSION_LOCATION")


LOCATION_FREQUENCY_SQL = _frequency_sql("ADMISSION_LOCATION")


def insurance_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Stays per insurance type, most common first."""
    return reports.frequency(_adm(spark, folder, columns=["ROW_ID", "INSURANCE"]), "INSURANCE")


INSURANCE_FREQUENCY_SQL = _frequency_sql("INSURANCE")


def ethnicity_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Stays per recorded ethnicity, most common first."""
    return reports.frequency(_adm(spark, folder, columns=["ROW_ID", "ETHNICITY"]), "ETHNICITY")


ETHNICITY_FREQUENCY_SQL = _frequency_sql("ETHNICITY")


def language_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Stays per language, unknown language as its own group."""
    return reports.frequency(_adm(spark, folder, columns=["ROW_ID", "LANGUAGE"]), "LANGUAGE")


LANGUAGE_FREQUENCY_SQL = _frequency_sql("LANGUAGE")


def diagnosis_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Stays per diagnosis text as written, most common first."""
    return reports.frequency(_adm(spark, folder, columns=["ROW_ID", "DIAGNOSIS"]), "DIAGNOSIS")


DIAGNOSIS_FREQUENCY_SQL = _frequency_sql("DIAGNOSIS")


def top_diagnoses(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent diagnosis texts."""
    return reports.top_k(reports.count_by(_adm(spark, folder, columns=["ROW_ID", "DIAGNOSIS"]), "DIAGNOSIS"),
                         "count", "DIAGNOSIS", k)


TOP_DIAGNOSES_SQL = _frequency_sql("DIAGNOSIS", limit=20)


def elective_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Stays whose type is exactly ELECTIVE."""
    return _adm(spark, folder, F.col("ADMISSION_TYPE") == "ELECTIVE").select(*ADMISSION_COLUMNS)


ELECTIVE_ADMISSIONS_SQL = "SELECT DISTINCT * FROM admissions WHERE ADMISSION_TYPE = 'ELECTIVE'"


def hospital_deaths(spark: SparkSession, folder: str) -> DataFrame:
    """Stays that ended in death in hospital."""
    return _adm(spark, folder, F.col("HOSPITAL_EXPIRE_FLAG") == 1).select(
        "ROW_ID", "SUBJECT_ID", "HADM_ID", "ADMITTIME", "DISCHTIME", "DEATHTIME"
    )


HOSPITAL_DEATHS_SQL = """
SELECT DISTINCT ROW_ID, SUBJECT_ID, HADM_ID, ADMITTIME, DISCHTIME, DEATHTIME
FROM admissions WHERE HOSPITAL_EXPIRE_FLAG = 1
"""


def preview_admissions(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """A few raw admission rows."""
    return reports.preview(raw(spark, folder, "admissions").select(*ADMISSION_COLUMNS), n)


def stay_length_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Elapsed and calendar stay length side by side for every stay."""
    return prepare.stay_lengths(_adm(spark, folder))


STAY_LENGTH_DEFINITIONS_SQL = f"""
SELECT ROW_ID, HADM_ID, {SQL_ELAPSED_DAYS} AS elapsed_days, {SQL_CALENDAR_DAYS} AS calendar_days
FROM (SELECT DISTINCT * FROM admissions)
"""


def emergency_admissions_extract(spark: SparkSession, folder: str, kind: str = "EMERGENCY") -> DataFrame:
    """Write the stays of type ``kind`` as a CSV file with a header and return them read back."""
    extract = _adm(spark, folder, F.col("ADMISSION_TYPE") == F.lit(kind)).select(*ADMISSION_COLUMNS)
    path = scratch_dir(spark, f"{kind.lower()}_admissions_csv")
    write_csv(extract, path, keep_empty=True)
    return read_csv_typed(spark, path, schemas.ADMISSIONS, multi_line=True)


EMERGENCY_ADMISSIONS_EXTRACT_SQL = "SELECT DISTINCT * FROM admissions WHERE ADMISSION_TYPE = 'EMERGENCY'"


def csv_round_trip_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Write admissions as CSV with a header and read them back against the declared schema."""
    path = scratch_dir(spark, "admissions_csv")
    write_csv(_adm(spark, folder).select(*ADMISSION_COLUMNS), path)
    return read_csv_typed(spark, path, schemas.ADMISSIONS, multi_line=True)


def text_line_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Write admissions as CSV text, read the lines back and split them at every comma."""
    path = scratch_dir(spark, "admissions_lines")
    header = write_csv_text(_adm(spark, folder).select(*ADMISSION_COLUMNS), path)
    fields = read_text_fields(spark, path, header)
    return fields.select(F.get(F.col("fields"), 0).try_cast("long").alias("ROW_ID"), "fields")
