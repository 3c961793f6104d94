"""Logistic models with a random intercept per group.

The fit follows the fast Laplace approach (no adaptive quadrature): for
the current variance, one penalized IRLS step updates the fixed effects and
all group intercepts together; the variance then takes a fixed-point step
on the Laplace likelihood. Each pass is two aggregates:

1. per group (in parallel): the weighted sums ``W``, ``X'w``, ``w z``,
   ``X'WX``, ``X'Wz`` and the log-likelihood of the group's rows;
2. per model: the Schur complement of the group intercepts, a p x p
   system plus a few scalars, collected to the driver and solved there.

Group intercepts live in a checkpointed DataFrame, never on the driver.
Several models (cohorts, variants) are fitted at once, keyed by ``by``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators.sizing import partition_by
from casebook.session import checkpoint_dir

RESIDUAL_VARIANCE = math.pi ** 2 / 3
#: Linear-predictor size beyond which a coefficient is treated as separated.
SEPARATION_LIMIT = 15.0


def _sig(eta):
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def fit_logistic_intercept(df: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    """In closed form: the intercept-only logistic model per ``by`` group.

    ``intercept = ln(p / (1 - p))`` and ``loglik = n (p ln p + (1 - p) ln(1 - p))``;
    when p is 0 or 1 the intercept is NULL and the log-likelihood 0.
    """
    g = df.groupBy(*by).agg(F.count(F.col(label)).alias("n"), F.avg(F.col(label).cast("double")).alias("p"))
    p = F.col("p")
    inner = (p > 0) & (p < 1)
    return g.select(*by, "n",
                    F.when(inner, F.log(p / (1 - p))).alias("intercept"),
                    F.when(inner, F.col("n") * (p * F.log(p) + (1 - p) * F.log(1 - p))).otherwise(F.lit(0.0)).alias("loglik"))


def fit_logistic(df: DataFrame, label: str, features: Sequence[str], max_iter: int = 50):
    """With covariates: Spark's binomial GLM (IRLS); returns the fitted model."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression
    data = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="skip").transform(df)
    glm = GeneralizedLinearRegression(family="binomial", link="logit", labelCol=label, maxIter=max_iter)
    return glm.fit(data)


def _extrapolate(steps: list[float], variance: float) -> float:
    """The next variance to try, from the steps so far (kept in ``steps``).

    The fixed-point steps approach their limit geometrically, and slowly for
    a variance near zero. Every fourth step therefore jumps to the limit that
    the last three point to on the log scale, by at most a factor of e^2.
    """
    steps.append(math.log(variance))
    if len(steps) < 4:
        return variance
    first, second = steps[2] - steps[1], steps[3] - steps[2]
    steps.clear()
    if first * second <= 0:
        return variance
    ratio = second / first
    jump = second * ratio / (1 - ratio) if ratio < 1 else math.copysign(2.0, second)
    return variance * math.exp(max(-2.0, min(2.0, jump)))


def fit_random_intercept(df: DataFrame, label: str, features: Sequence[str], group: str,
                         by: Sequence[str] = (), max_iter: int = 60, tol: float = 1e-4,
                         init_variance: float = 1.0, min_variance: float = 1e-6,
                         checkpoint_every: int = 5) -> DataFrame:
    """``logit P(y) = X beta + u_group``, ``u ~ N(0, variance)``, per ``by`` key.

    ``features`` excludes the intercept, which is always fitted. Rows with
    a NULL label or feature are left out. Identical rows are collapsed to
    weights first. A feature that is identically zero within a key is left
    out of that key's model, so models with different covariates (for
    example an empty and a growth variant) can be stacked under one key
    column and fitted in the same passes. Returns one row per key and term
    with the estimate and standard error, plus the key's variance, Laplace
    log-likelihood, observation and group counts, the passes used and whether
    the estimates settled. A key leaves the passes once it has settled or its
    estimates run off (``converged`` is false then, and after ``max_iter``
    passes). A key with a single outcome has no finite estimate: it gets one
    intercept row with NULL estimates.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    by = list(by)
    if not by:
        df = df.withColumn("_key", F.lit(0))
        by = ["_key"]
    xs = ["_x0"] + [f"_x{i + 1}" for i in range(len(features))]
    p = len(xs)
    base = df.select(*by, F.col(group).alias("_g"), F.col(label).cast("double").alias("_y"),
                     F.lit(1.0).alias("_x0"),
                     *[F.col(f).cast("double").alias(xs[i + 1]) for i, f in enumerate(features)])
    base = base.dropna(subset=["_g", "_y", *xs[1:]])
    # Partitioned by group once, as the intercepts are, so that no pass moves a row.
    rows = partition_by(base.groupBy(*by, "_g", "_y", *xs).agg(F.count(F.lit(1)).cast("double").alias("_n")), [*by, "_g"]).checkpoint()

    def params_frame(values: dict, prefix: str, with_var: bool):
        data = [(*k, *[float(b) for b in v], *([float(var[k])] if with_var else [])) for k, v in values.items()]
        cols = [*by, *[f"{prefix}{i}" for i in range(p)], *(["_var"] if with_var else [])]
        return F.broadcast(spark.createDataFrame(data, cols))

    def attach(frame, small):
        return frame.join(small, by, "inner")

    parts = rows.rdd.getNumPartitions()
    outcomes = rows.groupBy(*by).agg(F.min("_y").alias("lo"), F.max("_y").alias("hi"), F.sum("_n").alias("nobs"),
                                     F.count_distinct("_g").alias("groups")).collect()
    keys = [tuple(r[b] for b in by) for r in outcomes if r["lo"] != r["hi"]]
    beta = {k: np.zeros(p) for k in keys}
    var = {k: init_variance for k in keys}
    steps = {k: [] for k in keys}
    open_keys = set(keys)
    u = None
    stats = {}
    for it in range(1, max_iter + 1):
        if not open_keys:
            break
        r = attach(rows, params_frame({k: beta[k] for k in open_keys}, "_b", True))
        r = r.join(u, [*by, "_g"], "left") if u is not None else r.withColumn("_u", F.lit(0.0))
        uu = F.coalesce(F.col("_u"), F.lit(0.0))
        eta = sum((F.col(f"_b{i}") * F.col(xs[i]) for i in range(p)), F.lit(0.0)) + uu
        r = r.withColumn("_eta", eta).withColumn("_mu", _sig(F.col("_eta")))
        mu = F.col("_mu")
        wv = F.greatest(mu * (1 - mu), F.lit(1e-10))
        r = r.withColumn("_w", wv * F.col("_n")).withColumn("_z", F.col("_eta") + (F.col("_y") - mu) / wv)
        ll_row = F.col("_n") * (F.col("_y") * F.col("_eta") - F.log1p(F.exp(-F.abs(F.col("_eta"))))
                                - F.greatest(F.col("_eta"), F.lit(0.0)))
        aggs = [F.sum("_w").alias("W"), F.sum(F.col("_w") * F.col("_z")).alias("bz"),
                F.sum(ll_row).alias("ll"), F.first(uu).alias("u"), F.first("_var").alias("var"),
                F.sum("_n").alias("nobs")]
        aggs += [F.sum(F.col("_w") * F.col(xs[k])).alias(f"a{k}") for k in range(p)]
        aggs += [F.sum(F.col("_w") * F.col(xs[k]) * F.col("_z")).alias(f"d{k}") for k in range(p)]
        aggs += [F.sum(F.col("_w") * F.col(xs[k]) * F.col(xs[m])).alias(f"c{k}_{m}")
                 for k in range(p) for m in range(k, p)]
        g = r.groupBy(*by, "_g").agg(*aggs).cache()
        den = F.col("W") + F.lit(1.0) / F.col("var")
        gl = [F.sum(F.col(f"c{k}_{m}") - F.col(f"a{k}") * F.col(f"a{m}") / den).alias(f"S{k}_{m}")
              for k in range(p) for m in range(k, p)]
        gl += [F.sum(F.col(f"d{k}") - F.col(f"a{k}") * F.col("bz") / den).alias(f"R{k}") for k in range(p)]
        gl += [F.sum(F.col("u") * F.col("u")).alias("su2"),
               F.sum(F.col("var") * F.col("W") / (1 + F.col("var") * F.col("W"))).alias("edf"),
               F.sum(F.col("ll")).alias("ll"),
               F.sum(F.log1p(F.col("var") * F.col("W"))).alias("logdet"),
               F.count(F.lit(1)).alias("groups"), F.sum("nobs").alias("nobs")]
        gl += [F.max(F.abs(F.col(f"a{k}"))).alias(f"used{k}") for k in range(p)]
        tot = g.groupBy(*by).agg(*gl).collect()
        for row in tot:
            k = tuple(row[b] for b in by)
            active = [i for i in range(p) if i == 0 or (row[f"used{i}"] or 0) > 0]
            S = np.zeros((p, p))
            for a in range(p):
                for m in range(a, p):
                    S[a, m] = S[m, a] = row[f"S{a}_{m}"]
            R = np.array([row[f"R{a}"] for a in range(p)])
            Sa, Ra = S[np.ix_(active, active)], R[active]
            try:
                ba = np.linalg.solve(Sa, Ra)
                cov_a = np.linalg.inv(Sa)
            except np.linalg.LinAlgError:
                ba = np.linalg.lstsq(Sa, Ra, rcond=None)[0]
                cov_a = np.linalg.pinv(Sa)
            b_new = np.zeros(p)
            b_new[active] = ba
            v_old = var[k]
            laplace = row["ll"] - row["su2"] / (2 * v_old) - 0.5 * row["logdet"]
            v_new = row["su2"] / row["edf"] if row["edf"] and row["edf"] > 0 else min_variance
            v_new = max(v_new, min_variance)
            delta = max(float(np.max(np.abs(b_new - beta[k]))), abs(v_new - v_old) / max(v_old, 1e-3))
            # Complete separation has no finite optimum: such a key stops unsettled.
            runs_off = bool(np.max(np.abs(b_new)) >= SEPARATION_LIMIT)
            stats[k] = {"cov": cov_a, "active": active, "var": v_old, "loglik": laplace, "passes": it,
                        "groups": row["groups"], "nobs": row["nobs"], "converged": delta < tol and not runs_off}
            if delta < tol or runs_off:
                open_keys.discard(k)
            beta[k] = b_new
            var[k] = max(_extrapolate(steps[k], v_new), min_variance)
        if not open_keys:
            break
        # New intercepts from this pass's sums, under the new fixed effects and variance.
        gj = attach(g.drop("var"), params_frame({k: beta[k] for k in open_keys}, "_nb", True))
        fitted = sum((F.col(f"a{i}") * F.col(f"_nb{i}") for i in range(p)), F.lit(0.0))
        u_next = gj.select(*by, "_g", ((F.col("bz") - fitted) / (F.col("W") + F.lit(1.0) / F.col("_var"))).alias("_u"))
        u_next = u_next.repartition(parts, *by, "_g")
        if it % checkpoint_every == 0:
            # Cut the lineage now and then; cached passes in between are
            # recomputed from the last checkpoint if an executor is lost.
            u_next = u_next.checkpoint()
        else:
            u_next = u_next.cache()
            u_next.count()
        if u is not None:
            u.unpersist()
        u = u_next
        g.unpersist()
    if u is not None:
        u.unpersist()
    names = ["(intercept)", *features]
    out = []
    for k in keys:
        s = stats.get(k)
        if s is None:
            continue
        for j, i in enumerate(s["active"]):
            c = s["cov"][j, j]
            out.append((*k, names[i], float(beta[k][i]), math.sqrt(c) if c > 0 else None, float(s["var"]),
                        float(s["loglik"]), int(s["nobs"]), int(s["groups"]), s["passes"], s["converged"]))
    for r in outcomes:
        if r["lo"] == r["hi"]:
            out.append((*[r[b] for b in by], names[0], None, None, None, None, int(r["nobs"]), int(r["groups"]), 0, False))
    if by == ["_key"]:
        out = [row[1:] for row in out]
        by = []
    schema_by = [f"{b} {dict(rows.dtypes)[b]}" for b in by]
    schema = ", ".join(schema_by + ["term string", "estimate double", "std_error double", "variance double",
                                    "loglik double", "n_obs bigint", "n_groups bigint", "iterations int",
                                    "converged boolean"])
    return spark.createDataFrame(out, schema)


def intraclass_correlation(variance) -> float:
    """Share of latent variance between groups, ``var / (var + pi^2/3)``."""
    return variance / (variance + RESIDUAL_VARIANCE)


def compare_models(null_fit: DataFrame, full_fit: DataFrame, by: Sequence[str],
                   null_name: str = "null", full_name: str = "full") -> DataFrame:
    """Per key, the ICC of the full model and the likelihood-ratio statistic
    ``2 * (loglik_full - loglik_null)`` with the raw difference."""
    by = list(by)
    n = null_fit.groupBy(*by).agg(F.first("loglik").alias("loglik_null"))
    f = full_fit.groupBy(*by).agg(F.first("loglik").alias("loglik_full"), F.first("variance").alias("variance"))
    j = f.join(n, by, "inner")
    return j.select(*by, F.lit(null_name).alias("null_model"), F.lit(full_name).alias("full_model"), "variance",
                    (F.col("variance") / (F.col("variance") + F.lit(RESIDUAL_VARIANCE))).alias("icc"),
                    "loglik_null", "loglik_full",
                    (F.col("loglik_full") - F.col("loglik_null")).alias("loglik_diff"),
                    (2 * (F.col("loglik_full") - F.col("loglik_null"))).alias("lr_statistic"))
