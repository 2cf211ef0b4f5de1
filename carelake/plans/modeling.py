"""Readmission labels, training tables, the two models and their metrics."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.ml import datasets, features, models
from carelake.operators import joins, readmissions
from carelake.plans.common import SQL_CALENDAR_DAYS, distinct, raw
from carelake.plans.icu import icu_first_day_vitals
from carelake.session import checkpointed, scratch_dir


# The columns a stay-ordering job carries; narrowing before copies are removed
# keeps the range-split table written by the ordering pass small.
_STAY = ["ROW_ID", "SUBJECT_ID", "HADM_ID", "ADMITTIME", "DISCHTIME"]


def _adm(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    return distinct(spark, folder, "admissions", columns=[*_STAY, *extra])


_ORDER = "PARTITION BY SUBJECT_ID ORDER BY ADMITTIME ASC NULLS FIRST, HADM_ID ASC NULLS FIRST, ROW_ID"


def previous_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-based position of each stay among its patient's stays."""
    return readmissions.previous_admissions(_adm(spark, folder)).select(
        "ROW_ID", "SUBJECT_ID", "HADM_ID", "ADMITTIME", "NUM_PREV_ADMISSIONS")


PREVIOUS_ADMISSIONS_SQL = f"""
SELECT ROW_ID, SUBJECT_ID, HADM_ID, ADMITTIME,
       CAST(row_number() OVER ({_ORDER}) - 1 AS INTEGER) AS NUM_PREV_ADMISSIONS
FROM (SELECT DISTINCT * FROM admissions)
"""


def readmission_label_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Readmission label comparing each discharge with the previous admission."""
    return readmissions.repeat_admission_label(_adm(spark, folder)).select(
        "ROW_ID", "SUBJECT_ID", "HADM_ID", "ADMITTIME", "DISCHTIME", "READMISSION")


READMISSION_LABEL_AS_WRITTEN_SQL = f"""
SELECT ROW_ID, SUBJECT_ID, HADM_ID, ADMITTIME, DISCHTIME,
  CASE WHEN date_diff('day', CAST(timezone('UTC', DISCHTIME) AS DATE),
                      lag(CAST(timezone('UTC', ADMITTIME) AS DATE)) OVER ({_ORDER})) <= 30
       THEN 1 ELSE 0 END AS READMISSION
FROM (SELECT DISTINCT * FROM admissions)
"""


def readmission_label(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty-day label: the next stay starts 0..30 days after this discharge."""
    return readmissions.readmission_label(_adm(spark, folder)).select(
        "ROW_ID", "SUBJECT_ID", "HADM_ID", "ADMITTIME", "DISCHTIME", "READMISSION")


_NEXT_GAP = (f"date_diff('day', CAST(timezone('UTC', DISCHTIME) AS DATE), "
             f"lead(CAST(timezone('UTC', ADMITTIME) AS DATE)) OVER ({_ORDER}))")
READMISSION_LABEL_SQL = f"""
SELECT ROW_ID, SUBJECT_ID, HADM_ID, ADMITTIME, DISCHTIME,
  CASE WHEN {_NEXT_GAP} BETWEEN 0 AND 30 THEN 1 ELSE 0 END AS READMISSION
FROM (SELECT DISTINCT * FROM admissions)
"""


def readmission_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Training table of the readmission classifier."""
    return datasets.readmission_dataset(_adm(spark, folder))


_READMISSION_DATASET_SQL = f"""
SELECT ROW_ID, SUBJECT_ID, HADM_ID, {SQL_CALENDAR_DAYS} AS LENGTH_OF_STAY,
       NUM_PREV_ADMISSIONS, READMISSION
FROM (SELECT *, CAST(row_number() OVER ({_ORDER}) - 1 AS INTEGER) AS NUM_PREV_ADMISSIONS,
             CASE WHEN {_NEXT_GAP} BETWEEN 0 AND 30 THEN 1 ELSE 0 END AS READMISSION
      FROM (SELECT DISTINCT * FROM admissions))
WHERE SUBJECT_ID IS NOT NULL AND HADM_ID IS NOT NULL AND ADMITTIME IS NOT NULL AND DISCHTIME IS NOT NULL
"""
READMISSION_DATASET_SQL = _READMISSION_DATASET_SQL

_SPLIT_BUCKET_SQL = "CAST(('0x' || substr(md5('42:' || CAST(HADM_ID AS VARCHAR)), 1, 8))::UBIGINT % 100 AS INTEGER)"


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable 70/30 split of stays by a hash of HADM_ID."""
    stays = _adm(spark, folder).select("HADM_ID").filter(F.col("HADM_ID").isNotNull()).distinct()
    return datasets.with_split(stays, "HADM_ID")


TRAIN_TEST_SPLIT_SQL = f"""
SELECT HADM_ID, {_SPLIT_BUCKET_SQL} AS bucket,
       CASE WHEN {_SPLIT_BUCKET_SQL} < 70 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT HADM_ID FROM admissions WHERE HADM_ID IS NOT NULL)
"""


def readmission_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per readmission label in the whole table and in its test split."""
    ds = datasets.with_split(datasets.readmission_dataset(_adm(spark, folder)))
    tagged = ds.select(
        F.explode(F.when(F.col("split") == "test", F.array(F.lit("all"), F.lit("test")))
                  .otherwise(F.array(F.lit("all")))).alias("dataset"),
        F.col("READMISSION").alias("class"),
    )
    return tagged.groupBy("dataset", "class").agg(F.count(F.lit(1)).alias("count"))


READMISSION_CLASS_BALANCE_SQL = f"""
WITH ds AS ({_READMISSION_DATASET_SQL})
SELECT 'all' AS dataset, READMISSION AS class, count(*) AS count FROM ds GROUP BY READMISSION
UNION ALL
SELECT 'test', READMISSION, count(*) FROM ds WHERE {_SPLIT_BUCKET_SQL} >= 70 GROUP BY READMISSION
"""


def los_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Training table of the length-of-stay regression (stays narrowed to the
    columns it uses before copies are removed)."""
    adm = _adm(spark, folder, "HOSPITAL_EXPIRE_FLAG", *datasets.CATEGORICALS[:-1])
    pat = distinct(spark, folder, "patients")
    return datasets.los_dataset(joins.with_demographics(adm, pat))


def usable_categoricals(spark: SparkSession, folder: str) -> DataFrame:
    """Which demographic categories vary enough to be features."""
    return features.usable_categoricals(los_dataset(spark, folder), datasets.CATEGORICALS)


def _los_train(spark: SparkSession, folder: str):
    ds = datasets.with_split(los_dataset(spark, folder))
    keep = features.kept_columns(ds, datasets.CATEGORICALS)
    return ds, keep


def category_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Index of each kept category by training-row frequency."""
    ds, keep = _los_train(spark, folder)
    return features.category_indexes(ds.filter(F.col("split") == "train"), keep).select(
        "column", "category", "frequency", "index")


def los_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Assembled feature vectors (age, death flag, one-hot categories) per stay."""
    ds, keep = _los_train(spark, folder)
    pipeline = features.fit_feature_pipeline(ds.filter(F.col("split") == "train"), datasets.LOS_NUMERIC, keep)
    return pipeline.transform(ds).select(
        "ROW_ID", "LENGTH_OF_STAY", vector_to_array("features").alias("features"))


def train_readmission_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the classifier on training stays, save it, reload it and score the test stays."""
    # fitting passes over the rows many times, and scoring reads them once more
    ds = datasets.with_split(datasets.readmission_dataset(_adm(spark, folder))).persist()
    model = models.fit_readmission(ds.filter(F.col("split") == "train"), datasets.READMISSION_FEATURES)
    loaded = models.save_model(model, scratch_dir(spark, "readmission_model"))
    scored = models.score(loaded, ds.filter(F.col("split") == "test"))
    return scored.select(
        "ROW_ID", "READMISSION",
        F.get(vector_to_array("probability"), 1).alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def train_los_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the stay-length regression on training stays, save, reload, score the test stays."""
    ds, keep = _los_train(spark, folder)
    model = models.fit_los(ds.filter(F.col("split") == "train"), datasets.LOS_NUMERIC, keep)
    loaded = models.save_model(model, scratch_dir(spark, "los_model"))
    return models.score(loaded, ds.filter(F.col("split") == "test")).select(
        "ROW_ID", "LENGTH_OF_STAY", F.col("prediction").cast("double").alias("prediction"))


def readmission_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, weighted precision, recall and F1 on the test stays."""
    return models.classification_metrics(train_readmission_model(spark, folder))


def los_regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE, MSE and R squared on the test stays."""
    return models.regression_metrics(train_los_model(spark, folder))


def readmission_rate_by_insurance(spark: SparkSession, folder: str) -> DataFrame:
    """Stays, 30-day readmissions and their share per insurance type, over the
    readmission training table (keys and times present)."""
    labelled = readmissions.readmission_features(_adm(spark, folder, "INSURANCE"))
    kept = labelled.filter(F.col("SUBJECT_ID").isNotNull() & F.col("HADM_ID").isNotNull()
                           & F.col("ADMITTIME").isNotNull() & F.col("DISCHTIME").isNotNull())
    return kept.groupBy("INSURANCE").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_if(F.col("READMISSION") == 1).alias("readmissions"),
    ).withColumn("readmission_rate", F.col("readmissions") / F.col("stays"))


READMISSION_RATE_BY_INSURANCE_SQL = f"""
SELECT INSURANCE, count(*) AS stays, count(*) FILTER (WHERE READMISSION = 1) AS readmissions,
       (count(*) FILTER (WHERE READMISSION = 1))::DOUBLE / count(*) AS readmission_rate
FROM (SELECT *, CASE WHEN {_NEXT_GAP} BETWEEN 0 AND 30 THEN 1 ELSE 0 END AS READMISSION
      FROM (SELECT DISTINCT * FROM admissions))
WHERE SUBJECT_ID IS NOT NULL AND HADM_ID IS NOT NULL AND ADMITTIME IS NOT NULL AND DISCHTIME IS NOT NULL
GROUP BY INSURANCE
"""


def mortality_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Training table of the mortality classifier with its split."""
    tables = (raw(spark, folder, name) for name in ("icustays", "admissions", "patients"))
    return datasets.with_split(datasets.mortality_dataset(icu_first_day_vitals(spark, folder), *tables), "HADM_ID")


def train_icu_mortality_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict death in hospital from the first day in intensive care: fit, save, reload, score the test stays."""
    ds = checkpointed(mortality_dataset(spark, folder))
    model = models.fit_mortality(ds.filter(F.col("split") == "train"), datasets.MORTALITY_FEATURES)
    loaded = models.save_model(model, scratch_dir(spark, "mortality_model"))
    return models.score(loaded, ds.filter(F.col("split") == "test")).select(
        "ROW_ID", "ICUSTAY_ID", "died", F.get(vector_to_array("probability"), 1).alias("probability"))
