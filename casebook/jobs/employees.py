"""Jobs profiling the staff file and modelling churn."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators import features as FT
from casebook.operators import models as M
from casebook.operators.aggregates import crosstab, rate_by_dimensions
from casebook.operators.neighbours import knn_fill
from casebook.operators.profile import box_stats, correlation_matrix, density, distribution, profile
from casebook.operators.sizing import right_size
from casebook.plans import churn as CH
from casebook.session import output_root
from casebook.sources.tables import read_table


def _emp(spark, data_dir):
    return CH.clean_employees(read_table(spark, data_dir, "employees"))


def employee_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, count, nulls, mean, deviation, min, quartiles and max per numeric column."""
    return profile(_emp(spark, data_dir), CH.PROFILE_COLUMNS)


def salary_left_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of salary band by churn label, zeros included."""
    return crosstab(_emp(spark, data_dir), "salary", "left", [0, 1], prefix="left_")


def churn_rate_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of leavers by salary band, project count and tenure."""
    df = _emp(spark, data_dir)
    out = rate_by_dimensions(df, F.col("left") == 1, ["salary", "number_project", "time_spend_company"],
                             count_col="employees")
    return out.select("dimension", "value", F.col("employees").cast("long"), "rate")


def satisfaction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal bins of satisfaction over 0..1 for leavers and stayers."""
    df = _emp(spark, data_dir).filter(F.col("left").isNotNull())
    return distribution(df, "satisfaction_level", 0.0, 1.0, 10, by=["left"]).select(
        F.col("left").cast("int"), "bin", "lower", "upper", "count")


def hours_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of monthly hours for leavers and stayers."""
    return box_stats(_emp(spark, data_dir), "left", "average_montly_hours").select(
        F.col("left").cast("int"), "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def employee_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed distribution of each employee measure, for drawing beside its histogram."""
    return density(_emp(spark, data_dir), ["satisfaction_level", "number_project", "last_evaluation", "average_montly_hours", "time_spend_company"])


def employee_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of every pair of numeric columns."""
    return correlation_matrix(_emp(spark, data_dir), CH.PROFILE_COLUMNS)


def mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing scores and hours filled with the column mean."""
    cols = ["satisfaction_level", "last_evaluation", "average_montly_hours"]
    return FT.impute_mean(_emp(spark, data_dir), cols).select("empid", *cols)


#: Columns the nearest-neighbour fill compares and fills, on their own scales.
KNN_COLUMNS = ["satisfaction_level", "last_evaluation", "average_montly_hours", "number_project",
               "time_spend_company"]


def knn_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values filled with the mean over the five nearest employees that
    have the value (distance over the columns both have, unscaled)."""
    return knn_fill(_emp(spark, data_dir), "empid", KNN_COLUMNS, k=5)


def salary_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary indicators, dropping the alphabetically first band."""
    df = _emp(spark, data_dir)
    levels = FT.category_levels(df, F.col("salary"))
    out = FT.one_hot(df, "salary", levels)
    return out.select("empid", *[F.col(lv).cast("int") for lv in levels[1:]])


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of the numeric features."""
    cols = ["satisfaction_level", "last_evaluation", "number_project", "average_montly_hours", "time_spend_company"]
    return FT.standardize(_emp(spark, data_dir), cols).select("empid", *cols)


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42, test: float = 0.2) -> DataFrame:
    """Seeded, per-employee train/test assignment."""
    return FT.train_test_split(read_table(spark, data_dir, "employees", columns=["empid"]), "empid", test, seed)


def churn_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree churn probabilities and predictions for the test employees."""
    pred, _ = CH.boosted_predictions(read_table(spark, data_dir, "employees"),
                                     model_path=churn_model_path(spark, data_dir))
    return pred.select("empid", "probability", "prediction")


def churn_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest churn probabilities and predictions for the test employees."""
    train, test = CH.feature_table(read_table(spark, data_dir, "employees"))
    model = M.fit_random_forest(right_size(train), CH.FEATURES, CH.LABEL)
    return M.positive_probability(model.transform(test)).select(
        "empid", "probability", (F.col("probability") >= 0.5).cast("int").alias("prediction"))


def churn_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and accuracy of the boosted-tree predictions."""
    pred, _ = CH.boosted_predictions(read_table(spark, data_dir, "employees"),
                                     model_path=churn_model_path(spark, data_dir))
    return M.classification_report(pred, "label", "prediction")


#: Settings searched per model family. Boosted trees grow one after another and level by level,
#: so deep or long ones take far longer; pass wider ``grids`` to search them too.
SEARCH_GRIDS = {
    "random_forest": {"numTrees": [10, 50, 100, 130], "impurity": ["gini", "entropy"], "maxDepth": [2, 3],
                      "featureSubsetStrategy": ["sqrt", "log2"]},
    "boosted_trees": {"stepSize": [0.5, 0.1, 0.01, 0.001], "maxDepth": [3, 5], "maxIter": [10, 50],
                      "minInstancesPerNode": [4]},
}


def churn_model_selection(spark: SparkSession, data_dir: str, grids: dict = SEARCH_GRIDS) -> DataFrame:
    """Best setting per family by stratified five-fold accuracy on training rows,
    with its test accuracy after refitting on all training rows."""
    train, test = CH.feature_table(read_table(spark, data_dir, "employees"))
    train = FT.stratified_folds(train, CH.LABEL, "empid", 5).cache()
    rows = M.select_model(train, test, CH.FEATURES, CH.LABEL, grids)
    return spark.createDataFrame(rows, "family string, params string, cv_accuracy double, test_accuracy double")


def churn_model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the churn model trained on these rows is saved, so new data trains a new model."""
    key = CH.fingerprint(read_table(spark, data_dir, "employees"))
    return os.path.join(output_root(spark), "models", f"churn_boosted_trees_{key}")


# --- reference SQL (DuckDB, tables as views) used to test the jobs above ---------------------

SALARY_LEFT_CROSSTAB_SQL = """
SELECT lower(trim(salary)) AS salary, count(*) FILTER (WHERE "left" = 0)::BIGINT AS left_0,
       count(*) FILTER (WHERE "left" = 1)::BIGINT AS left_1
FROM employees GROUP BY 1
"""

CHURN_RATE_BY_DIMENSION_SQL = """
WITH d AS (
  SELECT 'salary' AS dimension, lower(trim(salary)) AS value, "left" FROM employees
  UNION ALL SELECT 'number_project', number_project::VARCHAR, "left" FROM employees
  UNION ALL SELECT 'time_spend_company', time_spend_company::VARCHAR, "left" FROM employees)
SELECT dimension, value, count(*)::BIGINT AS employees, avg(CASE WHEN "left" = 1 THEN 1.0 ELSE 0.0 END) AS rate
FROM d WHERE "left" IS NOT NULL GROUP BY 1, 2
"""

MEAN_IMPUTE_SQL = """
SELECT empid,
  coalesce(satisfaction_level, avg(satisfaction_level) OVER ())::DOUBLE AS satisfaction_level,
  coalesce(last_evaluation, avg(last_evaluation) OVER ())::DOUBLE AS last_evaluation,
  coalesce(average_montly_hours, avg(average_montly_hours) OVER ())::DOUBLE AS average_montly_hours
FROM employees
"""

SATISFACTION_HISTOGRAM_SQL = """
WITH e AS (SELECT "left", least(floor(satisfaction_level * 10), 9)::INTEGER AS bin FROM employees
           WHERE satisfaction_level IS NOT NULL AND "left" IS NOT NULL),
g AS (SELECT DISTINCT "left", unnest(range(0, 10))::INTEGER AS bin FROM e)
SELECT g."left", g.bin, g.bin * 0.1::DOUBLE AS lower, (g.bin + 1) * 0.1::DOUBLE AS upper, count(e.bin)::BIGINT AS count
FROM g LEFT JOIN e ON e."left" = g."left" AND e.bin = g.bin GROUP BY 1, 2
"""

KNN_IMPUTE_SQL = """
WITH e AS (
  SELECT empid,
       CASE WHEN isnan(satisfaction_level::DOUBLE) THEN NULL ELSE satisfaction_level::DOUBLE END AS x0,
       CASE WHEN isnan(last_evaluation::DOUBLE) THEN NULL ELSE last_evaluation::DOUBLE END AS x1,
       CASE WHEN isnan(average_montly_hours::DOUBLE) THEN NULL ELSE average_montly_hours::DOUBLE END AS x2,
       CASE WHEN isnan(number_project::DOUBLE) THEN NULL ELSE number_project::DOUBLE END AS x3,
       CASE WHEN isnan(time_spend_company::DOUBLE) THEN NULL ELSE time_spend_company::DOUBLE END AS x4
  FROM employees),
pairs AS (
  SELECT r.empid AS rid, d.empid AS did,
       r.x0 AS r0, r.x1 AS r1, r.x2 AS r2, r.x3 AS r3, r.x4 AS r4,
       d.x0 AS d0, d.x1 AS d1, d.x2 AS d2, d.x3 AS d3, d.x4 AS d4,
       CASE WHEN r.x0 IS NOT NULL AND d.x0 IS NOT NULL THEN pow(r.x0 - d.x0, 2) ELSE 0 END
       + CASE WHEN r.x1 IS NOT NULL AND d.x1 IS NOT NULL THEN pow(r.x1 - d.x1, 2) ELSE 0 END
       + CASE WHEN r.x2 IS NOT NULL AND d.x2 IS NOT NULL THEN pow(r.x2 - d.x2, 2) ELSE 0 END
       + CASE WHEN r.x3 IS NOT NULL AND d.x3 IS NOT NULL THEN pow(r.x3 - d.x3, 2) ELSE 0 END
       + CASE WHEN r.x4 IS NOT NULL AND d.x4 IS NOT NULL THEN pow(r.x4 - d.x4, 2) ELSE 0 END AS ss,
       (r.x0 IS NOT NULL AND d.x0 IS NOT NULL)::INT + (r.x1 IS NOT NULL AND d.x1 IS NOT NULL)::INT + (r.x2 IS NOT NULL AND d.x2 IS NOT NULL)::INT + (r.x3 IS NOT NULL AND d.x3 IS NOT NULL)::INT + (r.x4 IS NOT NULL AND d.x4 IS NOT NULL)::INT AS m
  FROM e r JOIN e d ON r.empid <> d.empid
  WHERE r.x0 IS NULL OR r.x1 IS NULL OR r.x2 IS NULL OR r.x3 IS NULL OR r.x4 IS NULL),
cand AS (SELECT *, sqrt(ss * 5.0 / m) AS dist FROM pairs WHERE m > 0),
tasks AS (
  SELECT rid, 0 AS c, d0 AS val, dist, did FROM cand WHERE r0 IS NULL AND d0 IS NOT NULL
  UNION ALL SELECT rid, 1 AS c, d1 AS val, dist, did FROM cand WHERE r1 IS NULL AND d1 IS NOT NULL
  UNION ALL SELECT rid, 2 AS c, d2 AS val, dist, did FROM cand WHERE r2 IS NULL AND d2 IS NOT NULL
  UNION ALL SELECT rid, 3 AS c, d3 AS val, dist, did FROM cand WHERE r3 IS NULL AND d3 IS NOT NULL
  UNION ALL SELECT rid, 4 AS c, d4 AS val, dist, did FROM cand WHERE r4 IS NULL AND d4 IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY rid, c ORDER BY dist, did) AS rn FROM tasks),
fills AS (SELECT rid, c, avg(val) AS fill FROM ranked WHERE rn <= 5 GROUP BY rid, c)
SELECT e.empid,
       coalesce(e.x0, max(f.fill) FILTER (WHERE f.c = 0), (SELECT avg(x0) FROM e))::DOUBLE AS satisfaction_level,
       coalesce(e.x1, max(f.fill) FILTER (WHERE f.c = 1), (SELECT avg(x1) FROM e))::DOUBLE AS last_evaluation,
       coalesce(e.x2, max(f.fill) FILTER (WHERE f.c = 2), (SELECT avg(x2) FROM e))::DOUBLE AS average_montly_hours,
       coalesce(e.x3, max(f.fill) FILTER (WHERE f.c = 3), (SELECT avg(x3) FROM e))::DOUBLE AS number_project,
       coalesce(e.x4, max(f.fill) FILTER (WHERE f.c = 4), (SELECT avg(x4) FROM e))::DOUBLE AS time_spend_company
FROM e LEFT JOIN fills f ON f.rid = e.empid
GROUP BY e.empid, e.x0, e.x1, e.x2, e.x3, e.x4
"""

EMPLOYEE_DENSITY_SQL = """
WITH v AS (UNPIVOT (SELECT satisfaction_level::DOUBLE AS satisfaction_level, number_project::DOUBLE AS number_project, last_evaluation::DOUBLE AS last_evaluation,
                           average_montly_hours::DOUBLE AS average_montly_hours, time_spend_company::DOUBLE AS time_spend_company FROM employees)
           ON COLUMNS(*) INTO NAME measure VALUE v),
ok AS (SELECT * FROM v WHERE NOT isnan(v)),
s AS (SELECT measure, count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h FROM ok GROUP BY 1),
g AS (SELECT *, unnest(range(200)) AS point FROM s WHERE lo < hi),
x AS (SELECT *, lo - 3 * h + point * (hi - lo + 6 * h) / 199 AS x FROM g)
SELECT measure, point::INT, x, sum(exp(-pow((x - v) / h, 2) / 2)) / any_value(n) / (any_value(h) * sqrt(2 * pi()))
FROM x JOIN ok USING (measure) GROUP BY 1, 2, 3
"""
