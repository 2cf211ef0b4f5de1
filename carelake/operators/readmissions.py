"""Per-patient ordering of stays: earlier-stay counts and readmission labels.

A patient's stays are ordered by ADMITTIME (null first), then HADM_ID, then
ROW_ID. Position, previous and next stay come from one pass that never puts
one patient's stays into a single task, however many there are:

1. the stays are range-partitioned on (SUBJECT_ID, order), so a patient with
   very many stays is cut into consecutive ranges, and checkpointed once
   (fixed ranges, cut lineage);
2. window functions run per (range, patient) piece;
3. a summary with one row per piece (count, first and last admission date)
   carries counts and neighbours across piece boundaries; a patient has at
   most one piece per range, so this small window is never skewed either;
4. the summary is joined back on (range, patient).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from carelake.functions import dates
from carelake.session import checkpointed, shuffle_partitions

_ORDER = ("ADMITTIME", "HADM_ID", "ROW_ID")


def _order_cols() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in _ORDER]


def patient_order() -> WindowSpec:
    """A patient's stays by ADMITTIME (null first), ties by HADM_ID, then ROW_ID."""
    return Window.partitionBy("SUBJECT_ID").orderBy(*_order_cols())


def patient_sequence(adm: DataFrame, ranges: int | None = None) -> DataFrame:
    """Add NUM_PREV_ADMISSIONS, PREV_ADMIT_DATE and NEXT_ADMIT_DATE (UTC dates of the
    neighbouring stays' ADMITTIME; null when there is none) to every stay."""
    n = ranges or shuffle_partitions(adm.sparkSession)
    ranged = checkpointed(
        adm.withColumn("_admit_date", dates.utc_date("ADMITTIME"))
        .repartitionByRange(n, F.col("SUBJECT_ID").asc_nulls_first(), *_order_cols())
        .withColumn("_range", F.spark_partition_id())
    )
    piece = Window.partitionBy("_range", "SUBJECT_ID").orderBy(*_order_cols())
    local = ranged.withColumns({
        "_rn": F.row_number().over(piece),
        "_lag": F.lag("_admit_date").over(piece),
        "_lead": F.lead("_admit_date").over(piece),
    })
    summary = ranged.groupBy("_range", "SUBJECT_ID").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("_admit_date", F.struct(*_order_cols_plain())).alias("_first"),
        F.max_by("_admit_date", F.struct(*_order_cols_plain())).alias("_last"),
    )
    across = Window.partitionBy("SUBJECT_ID").orderBy("_range")
    carry = summary.select(
        "_range", "SUBJECT_ID", "_n",
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_before"),
        F.lag("_last").over(across).alias("_prev_piece_last"),
        F.lead("_first").over(across).alias("_next_piece_first"),
    )
    joined = local.join(carry, ["_range", "SUBJECT_ID"], "left")
    out = joined.withColumns({
        "NUM_PREV_ADMISSIONS": (F.col("_before") + F.col("_rn") - 1).cast("int"),
        "PREV_ADMIT_DATE": F.when(F.col("_rn") > 1, F.col("_lag")).otherwise(F.col("_prev_piece_last")),
        "NEXT_ADMIT_DATE": F.when(F.col("_rn") < F.col("_n"), F.col("_lead"))
        .otherwise(F.col("_next_piece_first")),
    })
    return out.drop("_range", "_rn", "_lag", "_lead", "_n", "_before", "_prev_piece_last",
                    "_next_piece_first", "_admit_date")


def _order_cols_plain() -> list[Column]:
    # Struct ordering for min_by/max_by: a null ADMITTIME sorts first, as in the window.
    return [F.col("ADMITTIME").isNotNull().alias("_has_time"), *[F.col(c) for c in _ORDER]]


def previous_admissions(adm: DataFrame) -> DataFrame:
    """NUM_PREV_ADMISSIONS: zero-based position of the stay in the patient's order."""
    return patient_sequence(adm).drop("PREV_ADMIT_DATE", "NEXT_ADMIT_DATE")


def _as_written(seq: DataFrame, days: int) -> Column:
    gap = F.datediff(F.col("PREV_ADMIT_DATE"), dates.utc_date("DISCHTIME"))
    return F.when(gap <= days, 1).otherwise(0).cast("int")


def _next_within(seq: DataFrame, days: int) -> Column:
    gap = F.datediff(F.col("NEXT_ADMIT_DATE"), dates.utc_date("DISCHTIME"))
    return F.when(gap.between(0, days), 1).otherwise(0).cast("int")


def repeat_admission_label(adm: DataFrame, days: int = 30) -> DataFrame:
    """READMISSION = 1 when previous admit date minus this discharge date is at most ``days``.

    This compares a discharge with the *previous* admission, so it marks
    nearly every stay after the first; kept for comparison with the label below.
    """
    seq = patient_sequence(adm)
    return seq.withColumn("READMISSION", _as_written(seq, days)).drop(
        "NUM_PREV_ADMISSIONS", "PREV_ADMIT_DATE", "NEXT_ADMIT_DATE")


def readmission_label(adm: DataFrame, days: int = 30) -> DataFrame:
    """READMISSION = 1 when the patient's next stay starts 0..``days`` days after this discharge."""
    seq = patient_sequence(adm)
    return seq.withColumn("READMISSION", _next_within(seq, days)).drop(
        "NUM_PREV_ADMISSIONS", "PREV_ADMIT_DATE", "NEXT_ADMIT_DATE")


def readmission_features(adm: DataFrame, days: int = 30) -> DataFrame:
    """NUM_PREV_ADMISSIONS and the 30-day READMISSION label from one ordering pass."""
    seq = patient_sequence(adm)
    return seq.withColumn("READMISSION", _next_within(seq, days)).drop("PREV_ADMIT_DATE", "NEXT_ADMIT_DATE")
