"""Model fitting, scoring, persistence and evaluation."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler, VectorSlicer
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.ml.features import fit_feature_pipeline


def fit_readmission(train: DataFrame, features: Sequence[str], label: str = "READMISSION") -> PipelineModel:
    """Unregularised binary logistic regression with an intercept."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol=label, regParam=0.0, elasticNetParam=0.0,
                           fitIntercept=True, maxIter=200, tol=1e-9),
    ]).fit(train)


def standardised(train: DataFrame, features: Sequence[str]) -> SQLTransformer:
    """A stage that adds ``<feature>_scaled``: less the mean and over the standard deviation of
    ``train``; nulls, and features without spread there, become 0."""
    seen = train.agg(*(how(c).alias(f"{c}_{what}") for c in features
                       for what, how in (("mean", F.avg), ("std", F.stddev_samp)))).first()
    scaled = [f"coalesce(({c} - {seen[f'{c}_mean']!r}D) / {seen[f'{c}_std']!r}D, 0D) AS {c}_scaled"
              if seen[f"{c}_std"] else f"0D AS {c}_scaled" for c in features]
    return SQLTransformer(statement=f"SELECT *, {', '.join(scaled)} FROM __THIS__")


def fit_mortality(train: DataFrame, features: Sequence[str], label: str = "died", penalty: float = 0.005) -> PipelineModel:
    """Binary logistic regression on standardised features, with ``penalty`` times the
    sum of squared weights (the intercept left out) added to the mean log loss."""
    return Pipeline(stages=[
        standardised(train, features),
        VectorAssembler(inputCols=[f"{c}_scaled" for c in features], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol=label, family="binomial", standardization=False,
                           regParam=2 * penalty, elasticNetParam=0.0, maxIter=500, tol=1e-12),
    ]).fit(train)


def independent_columns(cov: np.ndarray, tol: float = 1e-10) -> list[int]:
    """Indices of a maximal set of feature columns that are linearly independent
    of each other and of the intercept, from their covariance matrix.

    A column is kept when the part of its variance not explained by the
    columns kept before it is more than ``tol`` of its variance; a constant
    column (no variance) is never kept.
    """
    kept: list[int] = []
    for j in range(cov.shape[0]):
        var = cov[j, j]
        if not np.isfinite(var) or var <= 0:
            continue
        if kept:
            b = cov[kept, j]
            resid = var - b @ np.linalg.solve(cov[np.ix_(kept, kept)], b)
        else:
            resid = var
        if resid > tol * var:
            kept.append(j)
    return kept


def design_covariance(df: DataFrame, col: str) -> np.ndarray:
    """Covariance matrix of a vector column, from one distributed correlation
    pass and one variance pass (a p x p matrix reaches the driver)."""
    corr = Correlation.corr(df, col, "pearson").first()[0].toArray()
    std = np.sqrt(df.select(Summarizer.variance(F.col(col)).alias("v")).first()["v"].toArray())
    cov = corr * np.outer(std, std)
    cov[~np.isfinite(cov)] = 0.0
    return cov


# Most feature columns whose covariance matrix is worked out; its exact solution
# takes time with the fourth power of their number.
EXACT_COLUMNS = 500


def fit_los(train: DataFrame, numeric: Sequence[str], categoricals: Sequence[str],
            label: str = "LENGTH_OF_STAY", exact_columns: int = EXACT_COLUMNS) -> PipelineModel:
    """Least-squares linear regression with an intercept, encoders fitted on ``train``.

    Each one-hot block has one slot per training category, so the blocks sum
    to the intercept column and the design is rank-deficient. The regression
    is fitted on a maximal set of linearly independent feature columns: the
    column space, and hence the least-squares predictions, are unchanged, while
    the normal equations become full rank and are solved exactly (no iterative
    fallback, no regularization). The kept columns are sliced out inside the
    saved pipeline.

    With more than ``exact_columns`` feature columns the same least squares are
    approached by passes over the rows (L-BFGS) instead, which need no matrix:
    each pass moves one number per column. Predictions agree to about 1e-4.
    """
    features = fit_feature_pipeline(train, numeric, categoricals)
    encoded = features.transform(train).select("features", label).persist()
    try:
        if encoded.schema["features"].metadata["ml_attr"]["num_attrs"] > exact_columns:
            regression = LinearRegression(featuresCol="features", labelCol=label, regParam=0.0, solver="l-bfgs",
                                          maxIter=1000, tol=1e-12).fit(encoded)
            return PipelineModel(stages=[*features.stages, regression])
        keep = independent_columns(design_covariance(encoded, "features"))
        slicer = VectorSlicer(inputCol="features", outputCol="design", indices=keep)
        regression = LinearRegression(featuresCol="design", labelCol=label, regParam=0.0,
                                      elasticNetParam=0.0, fitIntercept=True,
                                      solver="normal").fit(slicer.transform(encoded))
    finally:
        encoded.unpersist()
    return PipelineModel(stages=[*features.stages, slicer, regression])


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df)


def save_model(model: PipelineModel, path: str) -> PipelineModel:
    """Persist the whole fitted pipeline (encoders included) and load it back."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def classification_metrics(pred: DataFrame, label: str = "READMISSION", prediction: str = "prediction") -> DataFrame:
    """Accuracy and label-weighted precision, recall and F1 from one confusion-matrix pass."""
    conf = pred.groupBy(F.col(label).cast("double").alias("label"),
                        F.col(prediction).cast("double").alias("pred")).agg(F.count(F.lit(1)).alias("n"))
    per_label = conf.groupBy("label").agg(
        F.sum("n").alias("n_c"), F.sum(F.when(F.col("label") == F.col("pred"), F.col("n")).otherwise(0)).alias("tp"))
    per_pred = conf.groupBy(F.col("pred").alias("label")).agg(F.sum("n").alias("predicted"))
    per = per_label.join(per_pred, "label", "left").select(
        "n_c", "tp",
        F.when(F.coalesce("predicted", F.lit(0)) > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
        .alias("precision"),
        (F.col("tp") / F.col("n_c")).alias("recall"),
    ).withColumn(
        "f1", F.when(F.col("precision") + F.col("recall") > 0,
                     2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
        .otherwise(0.0))
    total = F.sum("n_c")
    return per.agg(
        (F.sum("tp") / total).alias("accuracy"),
        (F.sum(F.col("n_c") * F.col("precision")) / total).alias("weighted_precision"),
        (F.sum(F.col("n_c") * F.col("recall")) / total).alias("weighted_recall"),
        (F.sum(F.col("n_c") * F.col("f1")) / total).alias("f1"),
    )


def regression_metrics(pred: DataFrame, label: str = "LENGTH_OF_STAY", prediction: str = "prediction") -> DataFrame:
    """RMSE, MSE and R squared in one aggregation."""
    err = F.col(prediction) - F.col(label).cast("double")
    agg = pred.agg(
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(F.col(label).cast("double")) * F.count(F.lit(1))).alias("sst"),
    )
    return agg.select(
        F.sqrt("mse").alias("rmse"), "mse",
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("sst"))).alias("r2"),
    )
