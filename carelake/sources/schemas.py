"""Declared schemas of the raw clinical extracts and the message payloads.

Raw tables are read against these types so that codes keep leading zeros and
no column type depends on inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ADMISSIONS = _struct(
    ("ROW_ID", _L), ("SUBJECT_ID", _L), ("HADM_ID", _L),
    ("ADMITTIME", _TS), ("DISCHTIME", _TS), ("DEATHTIME", _TS),
    ("ADMISSION_TYPE", _S), ("ADMISSION_LOCATION", _S), ("DISCHARGE_LOCATION", _S),
    ("INSURANCE", _S), ("LANGUAGE", _S), ("RELIGION", _S), ("MARITAL_STATUS", _S),
    ("ETHNICITY", _S), ("EDREGTIME", _TS), ("EDOUTTIME", _TS), ("DIAGNOSIS", _S),
    ("HOSPITAL_EXPIRE_FLAG", _I), ("HAS_CHARTEVENTS_DATA", _I),
)

PATIENTS = _struct(
    ("ROW_ID", _L), ("SUBJECT_ID", _L), ("GENDER", _S), ("DOB", _TS), ("DOD", _TS),
    ("DOD_HOSP", _TS), ("DOD_SSN", _TS), ("EXPIRE_FLAG", _I),
)

DIAGNOSES_ICD = _struct(
    ("ROW_ID", _L), ("SUBJECT_ID", _L), ("HADM_ID", _L), ("SEQ_NUM", _I), ("ICD9_CODE", _S),
)

ICUSTAYS = _struct(
    ("ROW_ID", _L), ("SUBJECT_ID", _L), ("HADM_ID", _L), ("ICUSTAY_ID", _L),
    ("DBSOURCE", _S), ("FIRST_CAREUNIT", _S), ("LAST_CAREUNIT", _S),
    ("FIRST_WARDID", _I), ("LAST_WARDID", _I), ("INTIME", _TS), ("OUTTIME", _TS), ("LOS", _D),
)

CHARTEVENTS = _struct(
    ("ROW_ID", _L), ("SUBJECT_ID", _L), ("HADM_ID", _L), ("ICUSTAY_ID", _L), ("ITEMID", _L),
    ("CHARTTIME", _TS), ("STORETIME", _TS), ("CGID", _L), ("VALUE", _S), ("VALUENUM", _D),
    ("VALUEUOM", _S), ("WARNING", _I), ("ERROR", _I), ("RESULTSTATUS", _S), ("STOPPED", _S),
)

D_ITEMS = _struct(
    ("ROW_ID", _L), ("ITEMID", _L), ("LABEL", _S), ("ABBREVIATION", _S), ("DBSOURCE", _S),
    ("LINKSTO", _S), ("CATEGORY", _S), ("UNITNAME", _S), ("PARAM_TYPE", _S), ("CONCEPTID", _L),
)

# Broker record layout shared by every topic table and the file transport.
MESSAGES = T.StructType([
    T.StructField("topic", _S, True),
    T.StructField("partition", _I, True),
    T.StructField("offset", _L, True),
    T.StructField("timestamp", _TS, True),
    T.StructField("value", T.BinaryType(), True),
])

RAW_TABLES: dict[str, T.StructType] = {
    "admissions": ADMISSIONS,
    "patients": PATIENTS,
    "diagnoses_icd": DIAGNOSES_ICD,
    "icustays": ICUSTAYS,
    "chartevents": CHARTEVENTS,
    "d_items": D_ITEMS,
    "vitals_messages": MESSAGES,
    "admission_messages": MESSAGES,
    "published_messages": MESSAGES,
}

# Payload of a patient-vitals message. charttime stays text here so that an
# unreadable time can be told apart from a missing one.
VITAL_PAYLOAD = _struct(
    ("subject_id", _L), ("icustay_id", _L), ("charttime", _S),
    ("vital_sign", _L), ("value", T.FloatType()), ("unit", _S),
)

# Payload of a patient-admissions message.
ADMISSION_PAYLOAD = _struct(
    ("HADM_ID", _L), ("ADMITTIME", _S), ("HOSPITAL_EXPIRE_FLAG", _I),
    ("ADMISSION_TYPE", _S), ("ADMISSION_LOCATION", _S), ("DIAGNOSIS", _S),
    ("ETHNICITY", _S), ("RELIGION", _S), ("MARITAL_STATUS", _S),
)

# The four fields the one-minute trend variant reads.
ADMISSION_PAYLOAD_SHORT = _struct(
    ("HADM_ID", _L), ("ADMITTIME", _S), ("HOSPITAL_EXPIRE_FLAG", _I), ("ADMISSION_TYPE", _S),
)
