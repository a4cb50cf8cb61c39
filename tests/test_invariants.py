"""Differential and plan invariants.

- Changes, lags and rolling correlation agree with pandas on random series with gaps,
  NULLs and zero bases (pandas is the reference for `pct_change`, `shift` and
  `rolling().corr`; zero bases are NULL here where pandas gives infinity).
- Results do not depend on the input's partitioning, and a keyed run equals the union of
  single-series runs.
- Keyed jobs plan no single-partition exchange, and only the regression runs Python.
- Jobs over raw daily records parse each record's date once: no filter re-evaluates it.
"""

from __future__ import annotations

import datetime as dt
import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seriesmart.operators.series import add_changes, add_lags, add_rolling_corr
from seriesmart.plans import daily, fetching, marts, panel, rates


def random_series(n_series=25, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for s in range(n_series):
        months = sorted(rng.choice(np.arange(120), size=int(rng.integers(5, 80)), replace=False))
        for m in months:
            v = float(rng.normal(100, 5))
            u = rng.random()
            if u < 0.08:
                v = None
            elif u < 0.12:
                v = 0.0
            x = None if rng.random() < 0.05 else float(rng.normal())
            y = float(rng.normal()) if rng.random() > 0.05 else None
            if s % 7 == 0:
                x = 1.5  # constant regressor: correlation must be NULL, not an error
            rows.append((s, dt.date(2000 + m // 12, m % 12 + 1, 1), v, x, y))
    return rows


def close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and (math.isnan(b) or math.isinf(b)))
    return b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_changes_lags_corr_match_pandas(spark):
    rows = random_series()
    df = spark.createDataFrame(rows, "k int, month date, v double, x double, y double")
    out = add_changes(df, ("k",), "v")
    out = add_lags(out, ("k",), "v", (1, 3))
    out = add_rolling_corr(out, ("k",), "x", "y", 6, "c").toPandas()
    ref = pd.DataFrame(rows, columns=["k", "month", "v", "x", "y"]).sort_values(["k", "month"])
    g = ref.groupby("k")
    with np.errstate(divide="ignore", invalid="ignore"):
        ref["mom"] = g["v"].pct_change(1, fill_method=None)
        ref["yoy"] = g["v"].pct_change(12, fill_method=None)
    ref["v_lag1"] = g["v"].shift(1)
    ref["v_lag3"] = g["v"].shift(3)
    ref["c"] = g[["x", "y"]].apply(lambda f: f["x"].rolling(6).corr(f["y"])).reset_index(level=0, drop=True)
    merged = ref.merge(out, on=["k", "month"], suffixes=("_ref", ""))
    assert len(merged) == len(rows)
    for col in ("mom", "yoy", "v_lag1", "v_lag3", "c"):
        for a, b in zip(merged[col], merged[f"{col}_ref"]):
            a = None if pd.isna(a) else float(a)
            b = None if pd.isna(b) else float(b)
            assert close(b, a) if a is not None else (b is None or math.isinf(b) or math.isnan(b)), (col, a, b)


def test_partitioning_and_keys_do_not_change_results(spark):
    rows = random_series(8, seed=11)
    df = spark.createDataFrame(rows, "k int, month date, v double, x double, y double")

    def run(frame):
        return sorted(
            tuple(r) for r in add_changes(frame, ("k",), "v").select("k", "month", "mom", "yoy").collect()
        )

    keyed = run(df.repartition(7))
    assert keyed == run(df.coalesce(1))
    union = sorted(sum((run(df.where(F.col("k") == k)) for k in range(8)), []))
    assert keyed == union


JOBS = [
    daily.merge_chunked_series, daily.daily_to_monthly, daily.series_profile, daily.revision_report,
    rates.index_rates, rates.payload_validation, marts.feature_mart, marts.comovement_report,
    marts.lead_lag_profile, marts.driver_correlation, panel.panel_snapshot, panel.panel_changes,
    fetching.fetch_health, fetching.retry_queue,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plans_have_no_single_partition_exchange_or_python(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_only_the_regression_runs_python(spark, small_dir):
    plan = marts.mart_lag_regression(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan and "SinglePartition" not in plan


RAW_DAILY_JOBS = [
    daily.merge_chunked_series, daily.series_as_of, daily.daily_to_monthly, daily.revision_report,
    daily.series_profile, daily.stale_series, daily.approx_daily_quantiles, marts.feature_mart,
    marts.driver_coverage,
]


@pytest.mark.parametrize("job", RAW_DAILY_JOBS, ids=lambda j: j.__name__)
def test_raw_daily_dates_are_parsed_once(spark, small_dir, job):
    """Validity and date windows are conditions inside the aggregates. As filters on the
    parsed date, Catalyst would push them below the parsing projection (and below the
    record-key spread), evaluating the date parse a second time in the scan stage."""
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    pushed = [line for line in plan.splitlines() if re.search(r"Filter .*RLIKE\(data#", line)]
    assert not pushed, pushed
