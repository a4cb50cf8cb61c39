"""Plans of jobs over raw daily records: how often rows are shuffled, joined and kept."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from seriesmart.operators.series import merge_earliest_valid
from seriesmart.plans import daily, marts
from seriesmart.sources.landed import LANDED_SCHEMAS, Landing
from seriesmart.sources.store import Lake


def plan_of(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def landed(spark, scratch) -> str:
    """A landing folder with a few records, made up for these tests."""
    rows = {"daily_obs": "SELECT 1 + id % 2, id % 5, int(id), '0' || (1 + id % 9) || '/01/2024', string(id), "
                         "timestamp_ntz'2025-01-01 00:00:00' FROM range(40)"}
    for name in ("daily_obs", "payloads", "series_catalog"):
        schema = LANDED_SCHEMAS[name]
        df = spark.createDataFrame([], schema)
        if name in rows:
            df = spark.sql(rows[name]).toDF(*df.columns)
        df.write.parquet(f"{scratch}/growth-landed/{name}.parquet")
    return f"{scratch}/growth-landed"


@pytest.fixture()
def table(spark, scratch, request):
    return daily.latest_table(spark, str(scratch / f"growth-{request.node.name}"))


def test_profile_counts_in_fixed_width(spark, landed):
    plan = plan_of(daily.series_profile(spark, landed))
    assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan


def test_latest_merge_shuffles_once(spark, landed, table, monkeypatch):
    written = []
    write = type(spark.range(1)).write.fget
    monkeypatch.setattr(type(spark.range(1)), "write", property(lambda df: written.append(df) or write(df)))
    daily.upsert_latest(table, Landing(spark, landed).daily_obs)
    merged = [df for df in written if "seen_values" in df.columns]
    assert [plan_of(df).split("Initial Plan")[-1].count("Exchange ") for df in merged] == [1]


def test_later_merge_keeps_no_copy_of_its_batch(spark, landed, table, monkeypatch):
    kept = []
    persist = type(spark.range(1)).persist
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *a: kept.append(df) or persist(df, *a))
    obs = Landing(spark, landed).daily_obs
    for part in (0, 1):
        daily.upsert_latest(table, obs.where(f"request_id % 2 = {part}"))
    assert not kept


def test_impact_merges_records_once(spark, landed):
    plan = plan_of(marts.response_impact(spark, landed))
    assert "valor" not in plan


def test_flat_refresh_merges_records_once(spark, landed, scratch, monkeypatch):
    written = []
    write = type(spark.range(1)).write.fget
    monkeypatch.setattr(type(spark.range(1)), "write", property(lambda df: written.append(df) or write(df)))
    marts.flat_refresh(spark, landed, f"{scratch}/growth-extracts")
    plans = [plan_of(df) for df in written]
    assert len(plans) == 3
    assert sum("valor" in p for p in plans) == 1 and sum("body" in p for p in plans) == 1


def test_quarantine_drops_copies_once(spark, landed, monkeypatch):
    plans = []
    write = type(spark.range(1)).write.fget
    monkeypatch.setattr(type(spark.range(1)), "write", property(lambda df: plans.append(plan_of(df)) or write(df)))
    daily.daily_quarantine(spark, landed, Lake(spark, "growth_quarantine"))
    records = [p for p in plans if "fetched_at" in p]
    assert len(records) == 2 and all("InMemoryTableScan" in p for p in records)


def test_backtest_merges_records_once_and_shares_its_rows(spark, odd_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        backtest = marts.nowcast_backtest(spark, odd_dir)
        assert "valor" not in plan_of(backtest)
        assert backtest.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    final = plan_of(backtest).split("Initial Plan")[0]
    assert final.count("explode(sequence(greatest(month") == 1


def test_merge_by_month_keeps_a_month_in_one_task(spark):
    """60 days of 20 series, made up for this test."""
    obs = spark.range(1200).selectExpr(
        "id % 20 AS series_id", "id % 20 AS request_id", "int(id / 20) AS pos",
        "date_format(date_add(date'2024-01-01', int(id / 20)), 'dd/MM/yyyy') AS data", "'1.5' AS valor",
        "timestamp_ntz'2025-01-01 00:00:00' AS fetched_at")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would put these few rows together anyway
    try:
        merged = merge_earliest_valid(obs, by_month=True).withColumn("task", F.spark_partition_id())
        months = merged.groupBy("series_id", F.trunc("date", "month")).agg(F.countDistinct("task").alias("tasks")).collect()
        used = merged.select("task").distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(months) == 40 and {m["tasks"] for m in months} == {1} and used > 1


@pytest.mark.parametrize("by_month", [False, True])
def test_merge_of_odd_records(spark, by_month):
    """Undated and unreadable records win nothing, copies count once, and the earliest fetch wins.
    The records are made up for this test."""
    rows = [
        (1, 1, 0, "01/01/2024", "x", "2025-01-01"), (1, 2, 0, "01/01/2024", "2.0", "2025-01-03"),
        (1, 2, 0, "01/01/2024", "2.0", "2025-01-03"), (1, 3, 0, "01/01/2024", "3.0", "2025-01-02"),
        (1, 3, 1, None, "4.0", "2025-01-02"), (1, 3, 2, "31/02/2024", "5.0", "2025-01-02"),
        (2, 4, 0, "01/01/2024", None, "2025-01-02"), (None, 5, None, "02/01/2024", "6.0", None),
    ]
    schema = "series_id bigint, request_id bigint, pos int, data string, valor string, fetched_at string"
    obs = spark.createDataFrame(rows, schema).withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    got = {(r["series_id"], str(r["date"]), r["value"]) for r in merge_earliest_valid(obs, by_month=by_month).collect()}
    assert got == {(1, "2024-01-01", 3.0), (None, "2024-01-02", 6.0)}
