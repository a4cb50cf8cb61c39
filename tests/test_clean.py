"""Projection, filter, order and union helpers; filters on raw columns reach the scan."""

from __future__ import annotations

import datetime as dt

from seriesmart.operators import clean
from seriesmart.sources.landed import read_landed


def test_project_filter_sort_union(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2020, 2, 1), 2.0, "a"), (1, None, 1.0, "b"), (2, dt.date(2019, 1, 1), None, "c"),
         (3, dt.date(2021, 5, 1), 4.0, "d")],
        "series_id int, month date, v double, tag string",
    )
    projected = clean.project_columns(df, {"v": "value", "month": "month", "series_id": "series_id"})
    assert projected.columns == ["month", "value", "series_id"]
    assert clean.drop_null_time(df, "month").count() == 3
    assert clean.drop_incomplete(df, ["month", "v"]).count() == 2
    assert [r.series_id for r in clean.filter_year_range(df, "month", 2020, 2021).collect()] == [1, 3]
    assert clean.filter_date_range(df, "month", "2020-01-01", None).count() == 2
    assert sorted(r.series_id for r in clean.filter_entities(df, "series_id", [1, 3]).collect()) == [1, 1, 3]
    ids = spark.createDataFrame([(2,), (2,)], "id int")
    assert [r.tag for r in clean.filter_entities(df, "series_id", ids, "id").collect()] == ["c"]
    ordered = clean.sort_by_time(df, ("series_id",)).collect()
    assert [(r.series_id, r.tag) for r in ordered] == [(1, "a"), (1, "b"), (2, "c"), (3, "d")]
    u = clean.union_chunks([df.select("series_id"), df.select("series_id", "tag")])
    assert u.count() == 8 and sorted({r.chunk for r in u.collect()}) == [0, 1]


def test_raw_column_filters_are_pushed_to_the_scan(spark, small_dir):
    log = read_landed(spark, small_dir, "fetch_log")
    recent = clean.filter_date_range(log, "window_start", "2016-01-01", None)
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(window_start), GreaterThanOrEqual(window_start" in plan
    narrow = read_landed(spark, small_dir, "daily_obs").select("series_id")
    assert "ReadSchema: struct<series_id:bigint>" in narrow._jdf.queryExecution().executedPlan().toString()
