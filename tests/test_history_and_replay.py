"""Stored value histories, replayed and fetched payloads, and correlations computed in blocks."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesmart.operators.stats import pair_correlation
from seriesmart.plans import daily, fetching
from seriesmart.sources import payloads as pl
from seriesmart.sources.landed import LANDED_SCHEMAS, Landing
from seriesmart.sources.requests import fetch_payloads, land_payloads, with_retries
from sqlcheck import same_rows, spark_rows

OBS = "series_id bigint, request_id bigint, pos int, data string, valor string, fetched_at timestamp_ntz"


def landed(spark, *values):
    """Made-up records of one date: (day fetched, value)."""
    return spark.createDataFrame(
        [(1, day, 0, "02/01/2020", value, dt.datetime(2025, 1, day)) for day, value in values], OBS)


def test_late_response_splits_a_stored_period(spark, scratch):
    table = daily.history_table(spark, str(scratch / "history-late"))
    periods = lambda: [(r.value, r.valid_from.day, r.valid_to and r.valid_to.day)
                       for r in daily.value_periods(table.read()).orderBy("valid_from").collect()]
    daily.add_to_history(table, landed(spark, (1, "1.5"), (5, "1.50"), (9, "2"), (10, "n/a")))
    assert periods() == [(1.5, 1, 9), (2.0, 9, None)]
    late = landed(spark, (3, "7"))
    for _ in range(2):  # repeating a load changes nothing
        daily.add_to_history(table, late)
        assert periods() == [(1.5, 1, 3), (7.0, 3, 5), (1.5, 5, 9), (2.0, 9, None)]


@pytest.mark.parametrize("cutoff", ["2025-07-01", "2026-03-01"])
def test_history_holds_every_past_state(spark, odd_dir, scratch, cutoff):
    obs, then = Landing(spark, odd_dir).daily_obs, F.lit(cutoff).cast("timestamp_ntz")
    table = daily.history_table(spark, str(scratch / f"history-{cutoff}"))
    for batch in (obs.where(F.col("fetched_at") > then), obs.where(F.col("fetched_at") <= then)):
        daily.add_to_history(table, batch)
    known = daily.value_periods(table.read()).where(
        (F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
    latest = daily.latest_table(spark, str(scratch / f"latest-{cutoff}"))
    daily.upsert_latest(latest, obs.where(F.col("fetched_at") <= then))
    columns = ["series_id", "date", "value"]
    assert same_rows(spark_rows(known.select(columns))[1], spark_rows(latest.read().select(columns))[1])


def test_retries_wait_longer_each_time():
    waits = []

    def send(attempt):
        if attempt < 3:
            raise OSError("down")
        return "body"

    assert with_retries(send, 3, 1.5, waits.append) == ("body", 3, None)
    assert with_retries(send, 2, 1.5, waits.append) == (None, 2, "OSError: down")
    assert waits == [1.5, 3.0, 1.5]


def test_fetched_and_replayed_rows_decode_without_renaming(spark, odd_dir, scratch):
    requests = spark.createDataFrame(
        [(1, 10, "records", "mem://ok"), (2, 10, "records", "mem://down")], "request_id bigint, series_id bigint, shape string, url string")

    def fetch(url):
        if "down" in url:
            raise OSError("down")
        return '[{"data": "02/01/2020", "valor": "1.5"}]'

    stored = land_payloads(fetch_payloads(requests, fetch, backoff_s=0.0), str(scratch / "fetched"))
    assert set(spark.createDataFrame([], LANDED_SCHEMAS["payloads"]).columns) <= set(stored.columns)
    assert [(r.date, r.value) for r in pl.decode_daily_series(stored).collect()] == [(dt.date(2020, 1, 2), 1.5)]
    assert {r.request_id: r.payload_id is None for r in stored.collect()} == {1: False, 2: True}

    replayed = fetching.payload_replay(spark, odd_dir)
    for decode in (pl.decode_daily_series, pl.decode_period_map, pl.decode_indicator_panel):
        kept = Landing(spark, odd_dir).payloads.join(replayed.select("payload_id"), "payload_id", "left_semi")
        assert same_rows(spark_rows(decode(replayed))[1], spark_rows(decode(kept))[1])


@pytest.mark.parametrize("block", [3, 64])
def test_blocks_give_the_correlation_of_every_pair(spark, block):
    rng, series = np.random.default_rng(5), {}
    for s in range(14):
        months = np.sort(rng.choice(60, size=int(rng.integers(3, 60)), replace=False))
        changes = np.full(len(months), 0.1) if s % 5 == 0 else rng.normal(0, 0.01, len(months))
        if s == 3:
            changes[0] = 1e6  # one junk value must not spoil the others
        series[s] = dict(zip(months.tolist(), changes.tolist()))
    monthly = spark.createDataFrame(
        [(s, dt.date(2019 + m // 12, m % 12 + 1, 1), x) for s, row in series.items() for m, x in row.items()],
        "series_id bigint, month date, mom double")
    groups = spark.createDataFrame([(s, 7 if s < 12 else 8) for s in series], "series_id bigint, target_id bigint")
    expected = {}
    for a in series:
        for b in series:
            both = sorted(series[a].keys() & series[b].keys())
            if a < b and (a < 12) == (b < 12) and len(both) >= 10:
                x, y = ([series[s][m] for m in both] for s in (a, b))
                expected[a, b] = len(both), None if np.ptp(x) == 0 or np.ptp(y) == 0 else np.corrcoef(x, y)[0, 1]
    got = {(r.driver_a, r.driver_b): (r.n, r["corr"]) for r in pair_correlation(monthly, groups, 10, block).collect()}
    assert got.keys() == expected.keys() and expected
    for pair, (n, corr) in expected.items():
        assert got[pair][0] == n and (corr is None) == (got[pair][1] is None)
        assert corr is None or abs(got[pair][1] - corr) < 1e-7
