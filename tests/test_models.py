"""Training tables, the split, both models and their metrics."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from carelake.ml import datasets, features, models
from carelake.plans import modeling


def test_split_is_stable_and_near_seventy_percent(spark, medium):
    a = {r.HADM_ID: r.split for r in modeling.train_test_split(spark, medium).collect()}
    b = {r.HADM_ID: r.split for r in modeling.train_test_split(spark, medium).repartition(7).collect()}
    assert a == b
    share = sum(1 for s in a.values() if s == "train") / len(a)
    assert 0.6 < share < 0.8


def test_metrics_equal_mllib_evaluators(spark):
    rows = [(1, 1.0), (1, 0.0), (0, 0.0), (0, 0.0), (0, 1.0), (1, 1.0), (0, 0.0)]
    pred = spark.createDataFrame(rows, "READMISSION int, prediction double")
    mine = models.classification_metrics(pred).first()
    labelled = pred.withColumn("label", F.col("READMISSION").cast("double"))
    for name, metric in [("accuracy", "accuracy"), ("weighted_precision", "weightedPrecision"),
                         ("weighted_recall", "weightedRecall"), ("f1", "f1")]:
        ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName=metric)
        assert abs(mine[name] - ev.evaluate(labelled)) < 1e-12


def test_regression_metrics_equal_mllib(spark):
    rows = [(3, 2.5), (5, 6.0), (1, 1.5), (8, 7.0)]
    pred = spark.createDataFrame(rows, "LENGTH_OF_STAY int, prediction double")
    mine = models.regression_metrics(pred).first()
    labelled = pred.withColumn("label", F.col("LENGTH_OF_STAY").cast("double"))
    for name in ("rmse", "mse", "r2"):
        assert abs(mine[name] - RegressionEvaluator(metricName=name).evaluate(labelled)) < 1e-12


@pytest.mark.parametrize("folder_name", ["small", "medium"])
def test_linear_model_matches_least_squares(spark, request, folder_name):
    ds = datasets.with_split(modeling.los_dataset(spark, request.getfixturevalue(folder_name)))
    keep = features.kept_columns(ds, datasets.CATEGORICALS)
    train = ds.filter(F.col("split") == "train")
    model = models.fit_los(train, datasets.LOS_NUMERIC, keep)
    scored = model.transform(train).select("features", "LENGTH_OF_STAY", "prediction").collect()
    assert model.stages[-1].summary.totalIterations == 0
    x = np.array([r.features.toArray() for r in scored])
    x = np.hstack([x, np.ones((len(x), 1))])
    y = np.array([r.LENGTH_OF_STAY for r in scored], dtype=float)
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    want = x @ coef
    got = np.array([r.prediction for r in scored])
    assert np.allclose(got, want, rtol=1e-3, atol=1e-3)


def test_models_reload_and_predict_the_same(spark, small):
    first = modeling.train_readmission_model(spark, small).orderBy("ROW_ID").collect()
    second = modeling.train_readmission_model(spark, small).orderBy("ROW_ID").collect()
    assert [(r.ROW_ID, round(r.probability, 9)) for r in first] == [(r.ROW_ID, round(r.probability, 9)) for r in second]
    assert all(0.0 <= r.probability <= 1.0 for r in first)
    assert all(r.prediction == float(r.probability > 0.5) for r in first)


def test_feature_blocks_follow_category_indexes(spark, small):
    idx = modeling.category_indexes(spark, small).collect()
    vectors = modeling.los_feature_vectors(spark, small).collect()
    sizes = {}
    for r in idx:
        sizes[r.column] = sizes.get(r.column, 0) + 1
    assert len(vectors[0].features) == 2 + sum(sizes.values())
    slots = {(r["column"], r["category"]): r["index"] for r in idx}
    rows = {r.ROW_ID: r for r in modeling.los_dataset(spark, small).collect()}
    for v in vectors:
        start = 2
        for column in [c for c in datasets.CATEGORICALS if c in sizes]:
            block = v.features[start:start + sizes[column]]
            slot = slots.get((column, rows[v.ROW_ID][column]))
            assert block == [1.0 if i == slot else 0.0 for i in range(sizes[column])]
            start += sizes[column]


def test_usable_categoricals_checks_every_column(spark, small):
    got = {r.column: r for r in modeling.usable_categoricals(spark, small).collect()}
    assert set(got) == set(datasets.CATEGORICALS)
    assert all(r.keep == (r.cardinality >= 2) for r in got.values())


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_narrowed_los_dataset_equals_full_join(spark, request, folder_name):
    from carelake.plans import warehouse

    folder = request.getfixturevalue(folder_name)
    narrow = sorted(modeling.los_dataset(spark, folder).collect())
    full = sorted(datasets.los_dataset(warehouse.admissions_with_demographics(spark, folder)).collect())
    assert narrow == full and len(narrow) > 0


def test_many_categories_fit_like_least_squares(spark):
    # 5,000 wards of two to six stays each, and a type and an age that cross them
    rng = np.random.default_rng(3)
    ward = np.repeat(np.arange(5000), rng.integers(2, 7, 5000))
    kind, age = rng.integers(0, 4, len(ward)), rng.integers(18, 90, len(ward)).astype(float)
    days = rng.normal(0, 3, 5000)[ward] + np.array([0.0, 2.0, -1.0, 4.0])[kind] + 0.1 * age + rng.normal(0, 1, len(ward))
    rows = list(zip(range(len(ward)), map(str, ward.tolist()), map(str, kind.tolist()), age.tolist(), days.tolist()))
    train = spark.createDataFrame(rows, "id long, ward string, kind string, age double, days double")
    model = models.fit_los(train, ["age"], ["ward", "kind"], label="days")
    got = np.array([r.prediction for r in model.transform(train).orderBy("id").select("prediction").collect()])

    # with the mean of each ward taken off, few columns are left for NumPy
    def centred(x):
        return x - (np.bincount(ward, x) / np.bincount(ward))[ward]

    few = np.column_stack([centred(c) for c in (age, *(np.where(kind == k, 1.0, 0.0) for k in range(1, 4)))])
    coef, *_ = np.linalg.lstsq(few, centred(days), rcond=None)
    want = days - centred(days) + few @ coef
    assert np.abs(got - want).max() < 1e-3
