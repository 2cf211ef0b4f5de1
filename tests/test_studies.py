"""Comorbidity scores, quarantined rows and the classifiers' optima."""

from __future__ import annotations

import numpy as np

from carelake.ml import datasets, models
from carelake.plans import comorbidity, integrity, modeling


def test_charlson_points(spark):
    # made-up stays; codes as text, leading zeros kept
    codes = {1: ["41001", "41001", "4280"], 2: ["25000", "25040"], 3: ["5712", "5722"], 4: ["1629", "1970"],
             5: ["042", "0421"], 6: ["173", "4399", "V4340"], 7: ["5838", "25000"], 8: [], 9: ["5715"]}
    rows = [(stay, c) for stay, cs in codes.items() for c in cs] + [(None, "428"), (8, None), (99, "428")]
    stays = spark.createDataFrame([(s,) for s in codes] + [(1,), (None,)], "HADM_ID long")
    got = comorbidity.charlson_scores(stays, spark.createDataFrame(rows, "HADM_ID long, ICD9_CODE string")).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {
        1: (2, 2), 2: (1, 2), 3: (1, 3), 4: (1, 6), 5: (1, 6), 6: (1, 1), 7: (1, 1), 8: (0, 0), 9: (1, 1)}
    assert len(got) == 9


def test_faulty_rows_are_set_aside(spark, odd, scratch):
    for _ in range(2):  # a rerun replaces the rows
        report = integrity.warehouse_integrity_report(spark, odd, scratch).collect()
    assert len(report) == 9
    for r in report:
        kept = spark.read.parquet(f"{scratch}/{r.child_table}/{r.key_column}")
        counts = {f.fault: f["count"] for f in kept.groupBy("fault").count().collect()}
        assert counts.get("orphan", 0) == r.orphan_rows
        assert counts.get("conflicting", 0) == (r.conflicting_rows or 0)


def test_faults_of_keys(spark):
    keys = spark.createDataFrame([(1, 10), (2, 10), (None, 10), (3, 10), (1, None)], "HADM_ID long, SUBJECT_ID long")
    parent = spark.createDataFrame([(1, 10), (1, 11), (2, 11), (None, 10)], "HADM_ID long, SUBJECT_ID long")
    got = {(r[0], r[1]): r.fault for r in integrity.judge_keys(keys, parent, "HADM_ID").collect()}
    assert got == {(1, 10): None, (2, 10): "conflicting", (None, 10): "missing", (3, 10): "orphan", (1, None): "conflicting"}


def test_sound_rows_are_only_scanned(spark, scratch, capsys, monkeypatch):
    # made-up readings: row 3 is there twice, stay 7 is unknown, and stay 2 is another patient's
    table = [(1, 10, 1, "a"), (2, 10, None, "b"), (3, 10, 7, "c"), (3, 10, 7, "c"), (4, 11, 2, "d"), (5, 11, 2, "e")]
    spark.createDataFrame(table, "ROW_ID long, SUBJECT_ID long, HADM_ID long, VALUE string").write.parquet(f"{scratch}/t")
    readings = spark.read.parquet(f"{scratch}/t")
    patients = spark.createDataFrame([(10,), (11,)], "SUBJECT_ID long")
    stays = spark.createDataFrame([(1, 10), (2, 10)], "HADM_ID long, SUBJECT_ID long")
    parents = {"SUBJECT_ID": patients, "HADM_ID": stays}
    faulty = integrity.faulty_keys(readings, parents).localCheckpoint()
    want = [(3, "c", None, "orphan"), (4, "d", None, "conflicting"), (5, "e", None, "conflicting")]
    for limit in (2, 1):  # by broadcast, and by a shuffle
        monkeypatch.setattr(integrity, "BROADCAST_KEYS", limit)
        rows = integrity.faulty_rows(readings, faulty, parents, ["ROW_ID"])
        assert sorted(rows.select("ROW_ID", "VALUE", "SUBJECT_ID_fault", "HADM_ID_fault").collect()) == want
        rows.explain()
        before_join = capsys.readouterr().out.split("Join", 1)[1]
        assert limit == 1 or "Exchange hashpartitioning" not in before_join


def test_copies_are_set_aside_once(spark, scratch):
    # made-up tables with one ICU stay of an unknown patient, stored twice
    tables = {
        "patients": ("SUBJECT_ID long", [(1,)]),
        "admissions": ("ROW_ID long, SUBJECT_ID long, HADM_ID long", [(1, 1, 5)]),
        "diagnoses_icd": ("ROW_ID long, SUBJECT_ID long, HADM_ID long", [(1, 1, 5)]),
        "icustays": ("ROW_ID long, SUBJECT_ID long, HADM_ID long, ICUSTAY_ID long", [(1, 2, 5, 8), (1, 2, 5, 8)]),
        "chartevents": ("ROW_ID long, SUBJECT_ID long, HADM_ID long, ICUSTAY_ID long, ITEMID long", [(1, 1, 5, None, 9)]),
        "d_items": ("ITEMID long", [(9,)]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    report = {tuple(r[:2]): tuple(r[3:]) for r in integrity.warehouse_integrity_report(spark, scratch, f"{scratch}/bad").collect()}
    assert report["icustays", "SUBJECT_ID"] == (1, 0, 1, 1, 0)
    assert report["icustays", "HADM_ID"] == (1, 0, 0, 0, 1)
    assert report["chartevents", "ICUSTAY_ID"] == (1, 1, 0, 0, 0)
    for key in ("SUBJECT_ID", "HADM_ID"):
        assert spark.read.parquet(f"{scratch}/bad/icustays/{key}").count() == 1


def logistic_optimum(x, y, penalty):
    """Weights, intercept last, by Newton's method in NumPy."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([2 * penalty] * (x.shape[1] - 1) + [0.0])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge, x.T @ (p - y) / len(x) + ridge @ w)
    return w


def test_mortality_model_is_optimal(spark, medium):
    names = datasets.MORTALITY_FEATURES
    rows = modeling.mortality_dataset(spark, medium).collect()
    x = np.array([[np.nan if r[n] is None else r[n] for n in names] for r in rows])
    y, train = np.array([r.died for r in rows], float), np.array([r.split == "train" for r in rows])
    x = np.nan_to_num((x - np.nanmean(x[train], 0)) / np.nanstd(x[train], 0, ddof=1))
    w = logistic_optimum(x[train], y[train], 0.005)
    want = {r.ROW_ID: p for r, p in zip(rows, 1 / (1 + np.exp(-x @ w[:-1] - w[-1]))) if r.split == "test"}
    got = {r.ROW_ID: r.probability for r in modeling.train_icu_mortality_model(spark, medium).collect()}
    assert got.keys() == want.keys() and len(got) > 0
    assert all(abs(got[k] - want[k]) <= 1e-3 * want[k] for k in got)


def test_one_outcome_and_missing_values(spark, scratch):
    rows = [(1, 80.0, None), (1, None, None), (1, 90.0, None)]
    train = spark.createDataFrame(rows, "died int, a double, b double")
    model = models.save_model(models.fit_mortality(train, ["a", "b"]), scratch)
    assert [r.probability[1] for r in model.transform(train).collect()] == [1.0] * 3


def test_readmission_model_is_optimal_and_survives_saving(spark, medium, scratch):
    ds = modeling.readmission_dataset(spark, medium).cache()
    model = models.fit_readmission(ds, datasets.READMISSION_FEATURES)
    rows = model.transform(ds).orderBy("ROW_ID").collect()
    x = np.array([[float(r[n]) for n in datasets.READMISSION_FEATURES] for r in rows])
    w = logistic_optimum(x, np.array([r.READMISSION for r in rows], float), 0.0)
    got = np.array([r.probability[1] for r in rows])
    assert np.abs(got - 1 / (1 + np.exp(-x @ w[:-1] - w[-1]))).max() < 1e-4
    again = models.save_model(model, scratch).transform(ds).orderBy("ROW_ID").collect()
    assert [r.probability for r in again] == [r.probability for r in rows]
