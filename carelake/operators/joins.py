"""Single-key equi-joins between the clinical tables.

Join strategies are left to Spark's planner: a side is broadcast only when
its estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` (a size
check made by the planner, re-made by adaptive execution on the real size),
and otherwise joined sort-merge on the key, where adaptive execution splits a
skewed key's partition. The item dictionary is small and is broadcast that way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def admission_diagnoses(adm: DataFrame, dx: DataFrame) -> DataFrame:
    """One row per (diagnosis row, admission row) pair on HADM_ID; copies of a code kept."""
    a = adm.select(F.col("ROW_ID").alias("ADM_ROW_ID"), "HADM_ID", "LOS")
    d = dx.select(F.col("ROW_ID").alias("DX_ROW_ID"), "HADM_ID", "SEQ_NUM", "ICD9_CODE")
    return d.join(a, "HADM_ID", "inner").select(
        "DX_ROW_ID", "ADM_ROW_ID", "HADM_ID", "SEQ_NUM", "ICD9_CODE", "LOS"
    )


def patient_admissions(pat: DataFrame, adm: DataFrame) -> DataFrame:
    """One row per (patient row, admission row) pair on SUBJECT_ID."""
    p = pat.select(F.col("ROW_ID").alias("PATIENT_ROW_ID"), "SUBJECT_ID", "GENDER", "AGE")
    a = adm.select(F.col("ROW_ID").alias("ADM_ROW_ID"), "SUBJECT_ID", "HADM_ID",
                   "ADMITTIME", "DISCHTIME", "DEATHTIME")
    return a.join(p, "SUBJECT_ID", "inner").select(
        "PATIENT_ROW_ID", "ADM_ROW_ID", "SUBJECT_ID", "GENDER", "AGE",
        "HADM_ID", "ADMITTIME", "DISCHTIME", "DEATHTIME",
    )


PATIENT_DEMOGRAPHICS = ("PATIENT_ROW_ID", "GENDER", "DOB", "DOD", "EXPIRE_FLAG")


def with_demographics(adm: DataFrame, pat: DataFrame) -> DataFrame:
    """Every stay with the patient's demographic columns; stays without a patient keep nulls."""
    p = pat.select(F.col("ROW_ID").alias("PATIENT_ROW_ID"), "SUBJECT_ID", "GENDER", "DOB", "DOD",
                   "EXPIRE_FLAG")
    return adm.join(p, "SUBJECT_ID", "left").select(*adm.columns, *PATIENT_DEMOGRAPHICS)


def enrich_vitals(vitals: DataFrame, items: DataFrame, item_col: str = "vital_sign") -> DataFrame:
    """Attach LABEL and ABBREVIATION from the item dictionary (left join).

    The dictionary has one row per item; being far below the broadcast
    threshold it is broadcast by the planner, so the readings are not
    shuffled. A dictionary that grew past the threshold would be joined
    sort-merge instead.
    """
    dictionary = items.select(F.col("ITEMID").alias("_ITEMID"), "LABEL", "ABBREVIATION")
    return vitals.join(dictionary, F.col(item_col) == F.col("_ITEMID"), "left").drop("_ITEMID")
