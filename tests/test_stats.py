"""Statistics checked against brute force: numpy least squares, exact ranks, hand
arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from seriesmart.operators import stats
from seriesmart.plans import daily, marts
from seriesmart.plans.daily import clean_daily
from seriesmart.operators.series import daily_to_monthly


def test_lag_regression_matches_lstsq(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        mart = marts.feature_mart(spark, data_dir).toPandas()
        fit = marts.mart_lag_regression(spark, data_dir).toPandas().set_index(["target_id", "driver_id"])
        cols = list(stats.LAG_COLUMNS)
        checked = 0
        for key, g in mart.groupby(["target_id", "driver_id"]):
            g = g.dropna(subset=["mom", *cols])
            if g.empty:
                assert key not in fit.index
                continue
            row = fit.loc[key]
            assert row["n"] == len(g)
            x = np.column_stack([np.ones(len(g)), g[cols].to_numpy()])
            y = g["mom"].to_numpy()
            if len(g) < 10 or np.linalg.matrix_rank(x) < x.shape[1]:
                assert pd.isna(row["intercept"]) and pd.isna(row["r2"])
                continue
            beta, *_ = np.linalg.lstsq(x, y, rcond=None)
            got = row[["intercept", *stats.COEF_NAMES]].to_numpy(dtype=float)
            assert np.allclose(got, beta, rtol=1e-6, atol=1e-9), (key, got, beta)
            tss = ((y - y.mean()) ** 2).sum()
            r2 = 1 - ((y - x @ beta) ** 2).sum() / tss
            assert math.isclose(row["r2"], r2, rel_tol=1e-6, abs_tol=1e-9)
            checked += 1
        assert checked > 0 or data_dir == odd_dir


def test_regression_edge_cases(spark):
    rows = []
    rng = np.random.default_rng(7)
    for pair, n in ((1, 30), (2, 5), (3, 30)):
        for i in range(n):
            xs = rng.normal(size=4)
            if pair == 3:
                xs[2] = 0.25  # a constant regressor: the fit is not unique
            rows.append((pair, 1, float(1 + xs @ [2, -1, 0.5, 0.1]), *map(float, xs)))
    df = spark.createDataFrame(rows, "target_id bigint, driver_id bigint, mom double, "
                               + ", ".join(f"{c} double" for c in stats.LAG_COLUMNS))
    fit = {r.target_id: r for r in stats.lag_regression(df).collect()}
    assert math.isclose(fit[1].b_lag1, 2) and math.isclose(fit[1].intercept, 1) and math.isclose(fit[1].r2, 1)
    assert fit[2].n == 5 and fit[2].b_lag1 is None and fit[2].r2 is None
    assert fit[3].b_lag1 is None and fit[3].intercept is None


def within_rank(values: list[float], q: float, got: float) -> bool:
    s = sorted(values)
    n = len(s)
    exact = math.ceil(q * n)
    tol = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return any(abs(r - exact) <= tol for r in ranks)


def test_approx_daily_quantiles_ranks(spark, small_dir):
    got = daily.approx_daily_quantiles(spark, small_dir).toPandas()
    clean = clean_daily(spark, small_dir).withColumn("year", F.year("date")).toPandas()
    groups = {k: g["value"].tolist() for k, g in clean.groupby(["series_id", "year"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        vals = groups[(r.series_id, r.year)]
        assert r.n == len(vals)
        assert within_rank(vals, 0.5, r.p50) and within_rank(vals, 0.9, r.p90)


def test_approx_mom_distribution_ranks(spark, small_dir):
    got = daily.approx_mom_distribution(spark, small_dir).toPandas()
    moms = daily_to_monthly(clean_daily(spark, small_dir)).where("mom IS NOT NULL").toPandas()
    groups = {k: g["mom"].tolist() for k, g in moms.groupby("month")}
    assert len(got) == len(groups)
    for r in got.itertuples():
        vals = groups[r.month]
        assert r.n == len(vals)
        assert all(within_rank(vals, q, v) for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)))


def test_nowcast_uses_latest_driver_changes(spark, small_dir):
    mart = marts.feature_mart(spark, small_dir).toPandas()
    fit = marts.mart_lag_regression(spark, small_dir).toPandas().set_index(["target_id", "driver_id"])
    now = marts.target_mom_nowcast(spark, small_dir).toPandas()
    assert len(now) == len(fit)
    for r in now.itertuples():
        g = mart[(mart.target_id == r.target_id) & (mart.driver_id == r.driver_id)].sort_values("month")
        assert r.last_month == g["month"].iloc[-1]
        f = fit.loc[(r.target_id, r.driver_id)]
        xs = [g["driver_mom"].iloc[-n] if len(g) >= n else np.nan for n in (1, 3, 6, 12)]
        pred = f["intercept"] + sum(b * x for b, x in zip(f[list(stats.COEF_NAMES)], xs))
        if pd.isna(pred):
            assert pd.isna(r.predicted_mom)
        else:
            assert math.isclose(r.predicted_mom, pred, rel_tol=1e-9, abs_tol=1e-12)
