"""Nearest-neighbour fill against a brute-force search over every pair."""

import math
import os

import numpy as np
import pandas as pd

from casebook.jobs import employees
from casebook.operators.neighbours import knn_fill, search_radii

COLS = employees.KNN_COLUMNS


def brute_force(pdf: pd.DataFrame, cols, k=5) -> pd.DataFrame:
    ids = pdf["empid"].to_numpy()
    x = pdf[cols].to_numpy(dtype=float)
    n = len(cols)
    out = x.copy()
    means = np.nanmean(x, axis=0)
    for r in range(len(x)):
        for c in range(n):
            if not np.isnan(x[r, c]):
                continue
            cands = []
            for d in range(len(x)):
                if d == r or np.isnan(x[d, c]):
                    continue
                shared = ~np.isnan(x[r]) & ~np.isnan(x[d])
                m = shared.sum()
                if m == 0:
                    continue
                dist = math.sqrt(((x[r, shared] - x[d, shared]) ** 2).sum() * n / m)
                cands.append((dist, ids[d], x[d, c]))
            cands.sort(key=lambda t: (t[0], t[1]))
            top = cands[:k]
            out[r, c] = np.mean([t[2] for t in top]) if top else means[c]
    return pd.DataFrame(out, columns=cols).assign(empid=ids)


def _check(got: pd.DataFrame, want: pd.DataFrame, cols):
    got = got.sort_values("empid").reset_index(drop=True)
    want = want.sort_values("empid").reset_index(drop=True)
    assert list(got["empid"]) == list(want["empid"])
    for c in cols:
        assert np.allclose(got[c].to_numpy(float), want[c].to_numpy(float), rtol=1e-9, atol=1e-9), c


def test_small_rows_with_ties_and_gaps(spark):
    # Made-up rows: exact ties, a row with one shared column, a row with no
    # value at all, duplicated values, and a NaN treated as missing.
    rows = [
        (1, 0.5, 0.5, 150.0, 3.0, 2.0),
        (2, 0.5, 0.5, 150.0, 3.0, 2.0),
        (3, None, 0.5, 150.0, 3.0, 2.0),
        (4, 0.9, None, 151.0, None, 3.0),
        (5, None, None, None, None, None),
        (6, 0.1, 0.2, None, 4.0, float("nan")),
        (7, 0.3, 0.9, 300.0, 7.0, 10.0),
        (8, None, None, 299.0, None, None),
        (9, 0.7, 0.7, 200.0, 5.0, 4.0),
        (10, 0.5, 0.5, 150.0, 3.0, 2.0),
    ]
    df = spark.createDataFrame(rows, "empid long, " + ", ".join(f"{c} double" for c in COLS))
    got = knn_fill(df, "empid", COLS, k=3).toPandas()
    want = brute_force(df.toPandas().replace({np.nan: None}).astype({c: float for c in COLS}), COLS, k=3)
    _check(got, want, COLS)


def test_matches_brute_force_on_table(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    got = employees.knn_impute(spark, data).toPandas()
    pdf = employees._emp(spark, data).select("empid", *[employees.F.col(c).cast("double") for c in COLS]).toPandas()
    _check(got, brute_force(pdf, COLS), COLS)


def test_clusters_and_far_rows_with_several_gaps(spark):
    # Made-up rows: dense clusters, some rows far from all others, and up to three gaps a row.
    rng = np.random.default_rng(11)
    x = np.column_stack([rng.random(400).round(2), rng.random(400).round(2), rng.choice([150, 151, 152, 260, 9000], 400),
                         rng.integers(2, 5, 400), rng.choice([2, 3, 40], 400)]).astype(float)
    for gaps in range(3):
        x[np.arange(gaps, 400, 7), rng.integers(0, 5, len(range(gaps, 400, 7)))] = np.nan
        x[np.arange(0, 400, 9), gaps] = np.nan
    pdf = pd.DataFrame(x, columns=COLS).assign(empid=range(400))
    df = spark.createDataFrame([(int(i), *map(float, r)) for i, r in enumerate(x)],
                               "empid long, " + ", ".join(f"{c} double" for c in COLS))
    _check(knn_fill(df, "empid", COLS).toPandas(), brute_force(pdf, COLS), COLS)


def test_rows_without_the_widest_column_are_searched_in_a_small_radius():
    def donors(radius):  # scores in steps of 0.01 within the radius, of the rows with the same whole numbers
        return 500_000 / (6 * 9) * ((1 + 2 * int(radius * 100 + 1e-6)) / 101) ** 2

    radii = search_radii([1.0, 1.0, 5.0, 8.0], 500_000, 15, 480.0, 16, 4.0, [101, 101, 6, 9])
    assert 15 <= donors(radii[0]) < 60 and radii[-1] == 480.0 and radii == sorted(radii)
