"""Employee churn: feature table, training split and boosted-tree model."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.operators.features import column_means, impute_mean, nan_to_null, one_hot, train_test_split
from casebook.operators.models import positive_probability
from casebook.session import path_exists

NUMERIC = ["satisfaction_level", "last_evaluation", "number_project", "average_montly_hours",
           "time_spend_company", "work_accident", "promotion_last_5years"]
PROFILE_COLUMNS = NUMERIC + ["left"]
SALARY_LEVELS = ["high", "low", "medium"]
FEATURES = NUMERIC + ["low", "medium"]
LABEL = "left"
#: Boosted-tree settings chosen by the original tuning: rate 0.1, depth 20, 200 trees.
#: At least 4 rows per leaf stands in for the usual gradient-boosting default
#: of a unit minimum hessian per leaf (the logistic hessian is at most 1/4 per
#: row); without it depth-20 trees memorise single rows.
BOOSTED_SETTINGS = {"stepSize": 0.1, "maxDepth": 20, "maxIter": 200, "minInstancesPerNode": 4}


def clean_employees(employees: DataFrame) -> DataFrame:
    """NaN as NULL, salary trimmed and lower-cased."""
    return nan_to_null(employees).withColumn("salary", F.lower(F.trim(F.col("salary"))))


def model_inputs(employees: DataFrame) -> DataFrame:
    """Employee rows as model inputs: numeric features as doubles (NULL kept for
    the model's imputer), salary one-hot, label as double."""
    df = one_hot(clean_employees(employees), "salary", SALARY_LEVELS)
    return df.withColumns({c: F.col(c).cast("double") for c in NUMERIC + [LABEL]})


def feature_table(employees: DataFrame, seed: int = 42, test: float = 0.2,
                  impute: bool = True) -> tuple[DataFrame, DataFrame]:
    """(train, test); with ``impute`` the features are filled with *training* means."""
    df = train_test_split(model_inputs(employees), "empid", test, seed)
    if impute:
        means = column_means(df.filter(F.col("side") == "train"), NUMERIC)
        df = impute_mean(df, NUMERIC, means)
    return df.filter(F.col("side") == "train"), df.filter(F.col("side") == "test")


def churn_pipeline(settings: dict | None = None):
    """Mean imputation (learned on the rows it is fitted on), assembly and boosted
    trees in one pipeline, so a saved model carries its training means."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import Imputer, VectorAssembler
    from casebook.operators.boosting import BoostedTrees
    imputed = [f"{c}_imputed" for c in NUMERIC]
    params = {**BOOSTED_SETTINGS, **(settings or {})}
    return Pipeline(stages=[
        Imputer(inputCols=NUMERIC, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed + ["low", "medium"], outputCol="features", handleInvalid="keep"),
        BoostedTrees(labelCol=LABEL, featuresCol="features", **params)])


def fit_or_load(train: DataFrame, path: str | None, settings: dict | None = None):
    """Fit the churn model, or load it when ``path`` already holds a saved fit.

    Saving once lets scoring jobs and reports reuse one trained model.
    """
    from pyspark.ml import PipelineModel
    if path and path_exists(train.sparkSession, os.path.join(path, "metadata")):
        return PipelineModel.load(path)
    from casebook.operators.sizing import right_size
    data = right_size(train).cache()
    model = churn_pipeline(settings).fit(data)
    data.unpersist()
    if path:
        try:
            model.write().save(path)
        except Exception:  # another run saved the same fit first
            return PipelineModel.load(path)
    return model


def fingerprint(employees: DataFrame) -> str:
    """A key of the rows themselves, wherever they are stored: other data gives another key."""
    row = employees.agg(F.count(F.lit(1)).alias("n"),
                        F.sum(F.xxhash64(*sorted(employees.columns)).cast("decimal(20,0)")).alias("h")).first()
    settings = repr(sorted(BOOSTED_SETTINGS.items()))
    return hashlib.sha1(f"{row['n']}|{row['h']}|{settings}".encode()).hexdigest()[:16]


def boosted_predictions(employees: DataFrame, settings: dict | None = None,
                        model_path: str | None = None) -> tuple[DataFrame, object]:
    """Fit (or load) boosted trees on training rows; predictions for the test rows and the model."""
    train, test = feature_table(employees, impute=False)
    model = fit_or_load(train, model_path, settings)
    pred = positive_probability(model.transform(test))
    return pred.select("empid", F.col("probability").cast("double"),
                       (F.col("probability") >= 0.5).cast("int").alias("prediction"),
                       F.col(LABEL).cast("int").alias("label")), model
