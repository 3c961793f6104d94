"""Models on simulated rows whose answers are known."""

import numpy as np
from casebook.operators.mixed import fit_random_intercept
from casebook.operators.neighbours import search_radii


def test_random_intercept_recovers_a_known_variance(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g, u in enumerate(rng.normal(0, 1.0, 600)):
        for y in rng.random(25) < 1 / (1 + np.exp(-(0.5 + u))):
            rows.append(("varied", g, float(y)))
    rows += [("constant", g, 1.0) for g in range(5)]
    rows += [("independent", g, float(y)) for g in range(300) for y in rng.random(10) < 0.4]
    fit = {r["key"]: r for r in fit_random_intercept(
        spark.createDataFrame(rows, "key string, g long, y double"), "y", [], "g", ["key"]).collect()}
    assert fit["varied"]["converged"] and abs(fit["varied"]["variance"] - 1.0) < 0.25
    assert abs(fit["varied"]["estimate"] - 0.5) < 0.15
    assert fit["independent"]["converged"] and fit["independent"]["variance"] < 0.1
    assert fit["constant"]["estimate"] is None and not fit["constant"]["converged"]


def test_first_radius_expects_few_donors_however_wide_one_column_is():
    for rows in (5_000, 500_000):
        first = search_radii([1.0, 1.0, 214.0, 5.0, 8.0], rows, 5, 480.0, 6, 4.0)[0]
        share = np.prod([min(1.0, 2 * first / s) for s in (1.0, 1.0, 214.0, 5.0, 8.0)])
        assert 4.9 < rows * share < 5.1
