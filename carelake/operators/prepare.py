"""Table preparation: projections, filters and the four cleaned clinical tables.

Cleaning drops a row only when a column the table needs is missing (keys and
the times a derived column uses). Dropping on a null anywhere would remove
every surviving patient, since death times are null for the living; the
literal behaviour stays available through ``required="all"``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import dates
from carelake.sources.tables import distinct_rows, sql_view

DEFAULT_AS_OF = _dt.datetime(2152, 1, 1, tzinfo=_dt.timezone.utc)


def project(df: DataFrame, cols: Sequence[str], renames: dict[str, str] | None = None) -> DataFrame:
    """Select columns, then rename some."""
    out = df.select(*cols)
    return out.withColumnsRenamed(renames) if renames else out


def drop_incomplete(df: DataFrame, subset: Iterable[str] | str | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in ``subset``; ``"all"``/None checks every column."""
    if subset is None or subset == "all":
        return df.na.drop(how="any")
    return df.na.drop(how="any", subset=list(subset))


def admissions_of_type(adm: DataFrame, kind: str = "EMERGENCY") -> DataFrame:
    """Stays whose ADMISSION_TYPE equals ``kind`` exactly (case and spaces matter)."""
    return adm.filter(F.col("ADMISSION_TYPE") == F.lit(kind))


def admissions_of_type_sql(adm: DataFrame, kind: str = "EMERGENCY", view: str = "admissions_view") -> DataFrame:
    """The same filter written in Spark SQL over a temporary view."""
    escaped = kind.replace("'", "''")
    return sql_view(adm, view, f"SELECT * FROM {view} WHERE ADMISSION_TYPE = '{escaped}'")


def hospital_deaths(adm: DataFrame) -> DataFrame:
    """Stays that ended in death in hospital (expire flag 1, whatever DEATHTIME holds)."""
    return adm.filter(F.col("HOSPITAL_EXPIRE_FLAG") == 1)


def _as_of_literal(as_of: _dt.datetime | str) -> Column:
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    micros = int(as_of.timestamp()) * 1_000_000 + as_of.microsecond
    return F.timestamp_micros(F.lit(micros))


def clean_patients(
    raw: DataFrame,
    as_of: _dt.datetime | str = DEFAULT_AS_OF,
    required: Sequence[str] | str = ("SUBJECT_ID", "DOB"),
) -> DataFrame:
    """Patients with AGE in completed years at death, or at ``as_of`` for the living."""
    kept = drop_incomplete(raw, required)
    end = F.coalesce(F.col("DOD"), _as_of_literal(as_of))
    return distinct_rows(kept, "patients").withColumn("AGE", dates.age_completed("DOB", end))


def clean_admissions(
    raw: DataFrame,
    required: Sequence[str] | str = ("HADM_ID", "SUBJECT_ID", "ADMITTIME", "DISCHTIME"),
    whole_row: bool = False,
) -> DataFrame:
    """Hospital stays with elapsed (LOS) and calendar (LENGTH_OF_STAY) stay lengths.

    Negative stays are kept; exact copies count once (``whole_row``: by hashing
    the whole row, for inputs already narrowed to a few columns).
    """
    kept = distinct_rows(drop_incomplete(raw, required), "admissions", whole_row=whole_row)
    return kept.withColumns({
        "LOS": dates.elapsed_days("ADMITTIME", "DISCHTIME"),
        "LENGTH_OF_STAY": dates.calendar_days("ADMITTIME", "DISCHTIME"),
    })


def clean_diagnoses(
    raw: DataFrame,
    required: Sequence[str] | str = ("HADM_ID", "ICD9_CODE"),
    whole_row: bool = False,
) -> DataFrame:
    """Diagnosis rows with a stay and a code; the code stays exact text (0389, V3000)."""
    kept = drop_incomplete(raw, required).withColumn("ICD9_CODE", F.col("ICD9_CODE").cast("string"))
    return distinct_rows(kept, "diagnoses_icd", whole_row=whole_row)


def clean_icustays(
    raw: DataFrame,
    required: Sequence[str] | str = ("ICUSTAY_ID", "HADM_ID", "SUBJECT_ID", "INTIME", "OUTTIME"),
) -> DataFrame:
    """ICU stays with ICU_LOS, elapsed whole days as a double (47 hours -> 1.0)."""
    kept = distinct_rows(drop_incomplete(raw, required), "icustays")
    return kept.withColumn("ICU_LOS", dates.elapsed_days("INTIME", "OUTTIME").cast("double"))


def stay_lengths(adm: DataFrame) -> DataFrame:
    """Both stay-length definitions side by side, per stay."""
    return adm.select(
        "ROW_ID", "HADM_ID",
        dates.elapsed_days("ADMITTIME", "DISCHTIME").alias("elapsed_days"),
        dates.calendar_days("ADMITTIME", "DISCHTIME").alias("calendar_days"),
    )
