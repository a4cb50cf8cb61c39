"""Hand-built inputs with the awkward cases: junk values, gaps, duplicate keys, zero bases,
constant windows, reversed ranges. Each operator runs with no key (one series) and with
two interleaved series, which must give the same per-series answer."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from seriesmart.operators import mart as mart_ops
from seriesmart.operators import panel as panel_ops
from seriesmart.operators.series import (
    add_changes,
    add_rolling_corr,
    merge_earliest,
    month_gaps,
    monthly_mean,
)
from seriesmart.sources import payloads as pl
from seriesmart.sources.requests import request_windows


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def approx(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) < 1e-6


# a daily record-array payload with an impossible date and junk values.
F1_BODY = json.dumps([
    {"data": "02/01/2020", "valor": "4.00"}, {"data": "03/01/2020", "valor": "4.20"},
    {"data": "31/02/2020", "valor": "9.99"}, {"data": "03/02/2020", "valor": "4.51"},
    {"data": "04/02/2020", "valor": ""}, {"data": "02/03/2020", "valor": "n/a"},
    {"data": "01/04/2020", "valor": "5.412"},
])


def payload_frame(spark, rows):
    """rows: (payload_id, series_id, shape, body, fetched_at)."""
    return spark.createDataFrame(
        [(pid, 900 + pid, sid, shape, ts or dt.datetime(2025, 1, 1) + dt.timedelta(hours=pid), "application/json", body)
         for pid, sid, shape, body, ts in rows],
        "payload_id bigint, request_id bigint, series_id bigint, shape string, "
        "fetched_at timestamp_ntz, content_type string, body string",
    )


def test_f1_decode_and_monthly_changes(spark):
    payloads = payload_frame(spark, [(1, 7, "records", F1_BODY, None)])
    decoded = pl.decode_daily_series(payloads)
    rows = decoded.orderBy("pos").collect()
    assert [r.pos for r in rows] == [0, 1, 3, 4, 5, 6]
    assert [r.value for r in rows] == [4.0, 4.2, 4.51, None, None, 5.412]
    monthly = monthly_mean(decoded.select("series_id", "date", "value"))
    cases = {
        "rows": (dict(), [None, 0.1, None, None]),
        "fill": (dict(fill="forward"), [None, 0.1, 0.0, 0.2]),
    }
    for _, (kwargs, expected) in cases.items():
        out = add_changes(monthly, ("series_id",), "avg", **kwargs).orderBy("month").collect()
        assert [r.month for r in out] == [d("2020-01-01"), d("2020-02-01"), d("2020-03-01"), d("2020-04-01")]
        assert approx(out[0].avg, 4.1) and approx(out[1].avg, 4.51) and out[2].avg is None
        assert all(approx(r.mom, e) for r, e in zip(out, expected))
    dropped = monthly.where(F.col("avg").isNotNull())
    rows_first = add_changes(dropped, ("series_id",), "avg").orderBy("month").collect()
    assert [r.mom for r in rows_first][0] is None
    assert approx(rows_first[1].mom, 0.1) and approx(rows_first[2].mom, 0.2)
    calendar = add_changes(dropped, ("series_id",), "avg", align="calendar").orderBy("month").collect()
    assert approx(calendar[1].mom, 0.1) and calendar[2].mom is None


def test_f2_period_map(spark):
    body = json.dumps([{"id": "1", "resultados": [{"series": [
        {"serie": {"201912": "99", "202001": "100", "202002": "101", "202003": "...",
                   "202004": "103.02", "202013": "1", "2020": "7"}},
        {"serie": {"202001": "555"}}]}]}])
    payloads = payload_frame(spark, [(1, 5, "period_map", body, None)])
    got = pl.decode_period_map(payloads, 2020, 2020).orderBy("month").collect()
    assert [(r.month, r.value) for r in got] == [
        (d("2020-01-01"), 100.0), (d("2020-02-01"), 101.0), (d("2020-03-01"), None), (d("2020-04-01"), 103.02)
    ]
    counted = pl.decode_period_map(payloads, counted_only=True).orderBy("month").collect()
    assert [r.month for r in counted] == [d("2019-12-01"), d("2020-01-01"), d("2020-02-01"), d("2020-04-01")]


def test_f3_envelope(spark):
    body = json.dumps([{"page": 1, "pages": 1, "per_page": 20000, "total": 4}, [
        {"country": {"id": "BB", "value": "Beta"}, "date": "2021", "value": 14.5},
        {"country": {"id": "AA", "value": "Alpha"}, "date": "2021", "value": None},
        {"country": {"id": "AA", "value": "Alpha"}, "date": "2020", "value": 12},
        {"country": {"id": "AA", "value": "Alpha"}, "date": "1999", "value": 11.1}]])
    payloads = payload_frame(spark, [(1, 5, "envelope", body, None)])
    got = pl.decode_indicator_panel(payloads, 2000, 2025).orderBy("country_id", "year").collect()
    assert [(r.country_id, r.country, r.year, r.value) for r in got] == [
        ("AA", "Alpha", 2020, 12.0), ("AA", "Alpha", 2021, None), ("BB", "Beta", 2021, 14.5)
    ]


def test_bad_bodies_give_no_rows(spark):
    # Made-up broken bodies: truncated JSON, an HTML error page, an empty body, an object.
    bodies = ['[{"data":"02/01/2020","valor":"1"}', "<html>503</html>", "", '{"data":"02/01/2020","valor":"1"}']
    payloads = payload_frame(spark, [(i, 1, "records", b, None) for i, b in enumerate(bodies)])
    assert pl.decode_daily_series(payloads).count() == 0


@pytest.mark.parametrize("keyed", [False, True])
def test_f4_earliest_chunk_wins(spark, keyed):
    rows = [(1, 0, 0, 4.0), (1, 0, 1, 4.1), (1, 1, 0, 4.2), (2, 1, 1, 4.3)]
    series = [7, 8] if keyed else [7]
    data = [(s, day, chunk, pos, v + s) for s in series for day, chunk, pos, v in rows]
    df = spark.createDataFrame(data, "series_id int, day int, chunk int, pos int, value double")
    got = merge_earliest(df, ("series_id", "day"), ("chunk", "pos")).collect()
    assert sorted((r.series_id, r.day, r.value) for r in got) == sorted(
        (s, day, v + s) for s in series for day, v in [(1, 4.0), (2, 4.3)]
    )


def test_f5_request_windows(spark):
    cat = spark.createDataFrame(
        [(1, "records", 2000, 2026), (2, "records", 2030, 2020), (3, "records", None, 2020),
         (4, "records", 2021, None), (5, "period_map", 2000, 2020)],
        "series_id bigint, shape string, start_year int, end_year int",
    )
    got = request_windows(cat, current_year=2025).orderBy("series_id", "window_no").collect()
    assert [(r.series_id, r.window_start.year, r.window_end.year) for r in got] == [
        (1, 2000, 2009), (1, 2010, 2019), (1, 2020, 2026), (4, 2021, 2025)
    ]
    assert got[0].start_param == "01/01/2000" and got[0].end_param == "31/12/2009"


@pytest.mark.parametrize("keyed", [False, True])
def test_f6_join_then_lag(spark, keyed):
    targets = [2, 3, 4, 6]
    drivers = [1, 2, 4, 5, 6]
    pair_list = [(10, 20), (11, 21)] if keyed else [(10, 20)]
    pairs = spark.createDataFrame(pair_list, "target_id bigint, driver_id bigint")
    target = spark.createDataFrame(
        [(t, d(f"2020-{m:02d}-01"), 1.0, 0.0, 0.0) for t, _ in pair_list for m in targets],
        "series_id bigint, month date, level double, mom double, yoy double",
    )
    driver = spark.createDataFrame(
        [(dr, d(f"2020-{m:02d}-01"), 1.0, m / 100, 0.0) for _, dr in pair_list for m in drivers],
        "series_id bigint, month date, avg double, mom double, yoy double",
    )
    out = mart_ops.feature_mart(pairs, target, driver).where(F.col("target_id") == 10).orderBy("month").collect()
    assert [r.driver_mom for r in out] == [0.02, None, 0.04, 0.06]
    assert [r.driver_mom_lag1 for r in out] == [None, 0.02, None, 0.04]
    assert [r.driver_mom_lag3 for r in out] == [None, None, None, 0.02]


def test_f7_rolling_corr_window_3(spark):
    xs = [1, 2, 3, 4, None, 5, 5, 5, 2]
    ys = [2, 4, 6, 5, 1, 1, 2, 3, 4]
    rows = [(k, d(f"2020-{i + 1:02d}-01"), float(x) if x is not None else None, float(y))
            for k in (1, 2) for i, (x, y) in enumerate(zip(xs, ys))]
    df = spark.createDataFrame(rows, "k int, month date, x double, y double")
    out = add_rolling_corr(df, ("k",), "x", "y", 3, "c").where("k = 2").orderBy("month").collect()
    expected = [None, None, 1.0, 0.5, None, None, None, None, -0.866025]
    assert all(approx(r.c, e) for r, e in zip(out, expected)), [r.c for r in out]


def test_f8_dirty_panel(spark):
    obs = spark.createDataFrame(
        [(1, 1, 0, "I", "BB", "B", "2021", "14.5"), (1, 1, 1, "I", "AA", "A", "2020.0", "x"),
         (1, 1, 2, "I", "AA", "A", "2019", "12"), (1, 1, 3, "I", "AA", "A", "2019", "12"),
         (1, 1, 4, "I", None, "A", "2020", "1"), (1, 1, 5, "I", "AA", "A", "n/a", "1"),
         (1, 1, 6, "I", "AA", "A", "2020.5", "1")],
        "request_id bigint, page int, pos int, indicator_id string, country_id string, country string, "
        "date string, value string",
    ).withColumn("fetched_at", F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz"))
    got = panel_ops.clean_panel_rows(obs).collect()
    assert sorted((r.country_id, r.year, r.value) for r in got) == [
        ("AA", 2019, 12.0), ("AA", 2019, 12.0), ("AA", 2020, None), ("BB", 2021, 14.5)
    ]


def test_month_gaps_and_zero_base(spark):
    df = spark.createDataFrame(
        [(1, d("2020-01-01"), 0.0), (1, d("2020-02-01"), 2.0), (1, d("2020-05-01"), 3.0)],
        "series_id int, month date, avg double",
    )
    out = add_changes(df, ("series_id",), "avg").orderBy("month").collect()
    assert out[1].mom is None  # base 0 gives NULL, never an error or infinity
    assert approx(out[2].mom, 0.5)
    gaps = month_gaps(df).orderBy("month").collect()
    assert [r.month for r in gaps] == [d("2020-03-01"), d("2020-04-01")]


def test_catalog_codes_match_without_space_and_case(spark):
    from seriesmart.plans.catalog import canonical_ids

    # Made-up registrations of one code with odd spacing and case, plus an unrelated code.
    cat = spark.createDataFrame(
        [(10, "RATE.USD.QYX", False), (11, " rate. usd.qyx", True), (12, "RATE.USD.QYX ", True),
         (13, "Straße.X", False), (14, "STRASSE.X", False), (15, "OTHER", True)],
        "series_id bigint, code string, active boolean",
    )
    got = {r.series_id: (r.canonical_id, r.members) for r in canonical_ids(cat).collect()}
    assert got[10] == (11, 3) and got[11] == (11, 3) and got[12] == (11, 3)
    assert got[13] == (13, 2) and got[14] == (13, 2)
    assert got[15] == (15, 1)


def test_odd_items_of_a_panel_page_cost_only_themselves(spark):
    from seriesmart.plans.rates import classify_payloads

    record = {"indicator": {"id": "I", "value": "x"}, "country": {"id": "C", "value": "Cland"}, "date": "2020", "value": 1.5}
    twice = json.dumps([{}, [record]]).replace('"date": "2020"', '"date": "1990", "date": "2020"')
    pages = {
        1: [{}, [record, 5]], 2: [{}, [1, 2]], 3: [{}, [None, json.dumps(record), [record], record | {"country": "C"}, record]],
        4: [{}, []], 5: [{}, {"0": record}], 6: [{}, json.dumps([record])],
    }
    payloads = payload_frame(spark, [(i, 7, "envelope", json.dumps(p), None) for i, p in pages.items()] + [(7, 7, "envelope", twice, None)])
    got = {(r.payload_id, r.pos, r.country_id, r.year, r.value) for r in pl.decode_indicator_panel(payloads).collect()}
    assert got == {(1, 0, "C", 2020, 1.5), (3, 3, None, 2020, 1.5), (3, 4, "C", 2020, 1.5), (7, 0, "C", 2020, 1.5)}
    status = {r.payload_id: (r.status, r["items"], r.bad_items) for r in classify_payloads(payloads).collect()}
    assert status == {1: ("ok", 2, 1), 2: ("ok", 2, 2), 3: ("ok", 5, 3), 4: ("ok", 0, 0), 5: ("wrong_shape", None, None),
                      6: ("wrong_shape", None, None), 7: ("ok", 1, 0)}
