"""Incremental mart refreshes, replayed nowcasts and service requests, against full rebuilds."""

from __future__ import annotations

import math
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.sql import functions as F

from seriesmart.operators import mart as mart_ops
from seriesmart.operators import stats
from seriesmart.operators.series import daily_to_monthly, merge_earliest_valid
from seriesmart.plans import fetching, mart_updates, marts
from seriesmart.plans.rates import index_rates
from seriesmart.sources.landed import Landing
from seriesmart.sources.requests import panel_requests
from sqlcheck import same_rows, spark_rows


def by_key(df, keys=3):
    return {tuple(r)[:keys]: tuple(r)[keys:] for r in df.collect()}


def unequal(a, b):
    return (a is None) != (b is None) or a is not None and abs(a - b) > 1e-9 * max(1, abs(b))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_refresh_returns_what_changed_and_nothing_else(spark, request, which, scratch):
    data_dir, path = request.getfixturevalue(which), str(scratch / f"mart-{which}")
    changes = mart_updates.mart_incremental_refresh(spark, data_dir, path=path)
    assert changes.columns == [*mart_updates.MART_KEYS, "change", *mart_updates.MART_VALUES]
    table = mart_updates.mart_table(spark, path)
    columns = [*mart_updates.MART_KEYS, *mart_updates.MART_VALUES]
    full = marts.feature_mart(spark, data_dir).select(columns)
    assert same_rows(spark_rows(table.read().select(columns))[1], spark_rows(full)[1])

    # Without responses before the refresh, no earlier mart was stored.
    old = by_key(table.read(1).select(columns)) if table.version() > 1 else {}
    expected = {k: "changed" if k in old else "added" for k, v in by_key(full).items()
                if k not in old or any(map(unequal, old[k], v))}
    assert {tuple(r)[:3]: r["change"] for r in changes.collect()} == expected

    before = spark_rows(table.read())[1]
    mart_updates.merge_mart_rows(table, changes, 1)
    assert same_rows(spark_rows(table.read().drop("refresh"))[1], [r[:-2] + r[-1:] for r in before])
    assert mart_updates.mart_incremental_refresh(spark, data_dir, path=path).count() == 0


def test_backtest_equals_a_rebuild_for_each_month(spark, odd_dir):
    got = by_key(marts.nowcast_backtest(spark, odd_dir))
    assert got
    land, rates, months = Landing(spark, odd_dir), index_rates(spark, odd_dir), sorted({k[2] for k in got})
    for month in (months[0], months[-1]):
        begin = F.lit(str(month))
        obs = land.daily_obs.where(F.col("fetched_at") <= begin.cast("timestamp_ntz"))
        within = (F.col("date") >= "2010-01-01") & (F.col("date") < begin.cast("date"))
        rebuilt = mart_ops.feature_mart(
            mart_ops.mart_pairs(land.series_catalog, obs), rates, daily_to_monthly(merge_earliest_valid(obs, within=within))).cache()
        fits = by_key(stats.lag_regression(rebuilt.where(F.col("month") < begin.cast("date"))), 2)
        expected = {}
        for r in rebuilt.where(F.col("month") == begin.cast("date")).collect():
            n, intercept, *slopes, _ = fits.get((r["target_id"], r["driver_id"]), (0, None, None))
            lags = [r[c] for c in stats.LAG_COLUMNS]
            if intercept is not None and None not in lags:
                predicted = intercept + sum(b * x for b, x in zip(slopes, lags))
                expected[r["target_id"], r["driver_id"], month] = (n, predicted, r["mom"])
        own = {k: v for k, v in got.items() if k[2] == month}
        assert own.keys() == expected.keys()
        for k, (n, predicted, actual) in expected.items():
            assert own[k][0] == n and math.isclose(own[k][1], predicted, rel_tol=1e-6, abs_tol=1e-9)
            assert own[k][2] == actual and own[k][3] == (None if actual is None else own[k][1] - actual)


def test_requests_are_read_back_as_sent(spark, small_dir):
    # Codes made up to hold every kind of awkward character.
    catalog = spark.createDataFrame(
        [(1, "envelope", "A&b=c +%41 é/?#;"), (2, "envelope", ""), (3, "period_map", "x"), (4, "records", "y")],
        "series_id bigint, shape string, code string")
    countries = spark.createDataFrame([("QB",), ("Q A",), ("QÉ&",)], "country_id string")
    rows = {r["series_id"]: r.asDict() for r in panel_requests(catalog, countries).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1]["countries"] == "Q A;QB;QÉ&" and rows[1]["indicator"] == "A&b=c +%41 é/?#;"
    for r in [*rows.values(), *(x.asDict() for x in fetching.monthly_panel_requests(spark, small_dir).collect())]:
        sent = {k: str(v) for k, v in r.items() if k not in ("url", "shape", "series_id") and v is not None}
        if r["shape"] == "period_map":
            sent["series_id"] = str(r["series_id"])
        assert {k: v[0] for k, v in parse_qs(urlsplit(r["url"]).query, keep_blank_values=True).items()} == sent
