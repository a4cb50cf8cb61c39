"""Streams over a landing folder that fills up in two steps, with a restart from the
checkpoint in between. The final tables must equal the batch jobs over the same rows,
with nothing lost and nothing doubled."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seriesmart.operators.series import monthly_mean
from seriesmart.plans import daily, panel, rates
from seriesmart.plans.daily import clean_daily
from seriesmart.sources.landed import LANDED_SCHEMAS
from seriesmart.streaming import jobs
from sqlcheck import same_rows, spark_rows


def land_in_parts(src_dir: str, name: str, dest: Path, parts: int, first: int) -> list[Path]:
    """Split a landed table into `parts` files in reverse row order (late rows arrive
    first); copy the first `first` into `dest` and return the rest for later."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    table = table.take(list(range(table.num_rows - 1, -1, -1)))
    staged = dest.parent / f"{dest.name}-staged-{name}"
    staged.mkdir(parents=True, exist_ok=True)
    dest.mkdir(parents=True, exist_ok=True)
    size = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = staged / f"{name}-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        files.append(path)
    for f in files[:first]:
        shutil.copy(f, dest / f.name)
    return files[first:]


def finish_landing(rest: list[Path], dest: Path) -> None:
    for f in rest:
        shutil.copy(f, dest / f.name)


def rows_of(df, cols):
    return spark_rows(df.select(*cols))[1]


@pytest.fixture()
def folders(scratch, request):
    name = request.node.name.replace("[", "-").replace("]", "")
    base = scratch / f"stream-{name}"
    return base / "landing", str(base / "table"), str(base / "checkpoint")


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_daily_bronze_restart(spark, request, which, folders):
    small_dir = request.getfixturevalue(which)
    landing, table, ckpt = folders
    rest = land_in_parts(small_dir, "daily_obs", landing, 6, 3)
    jobs.stream_daily_bronze(spark, str(landing), table, ckpt, max_files_per_trigger=1)
    finish_landing(rest, landing)
    out = jobs.stream_daily_bronze(spark, str(landing), table, ckpt, max_files_per_trigger=1)
    again = jobs.stream_daily_bronze(spark, str(landing), table, ckpt)
    expected = rows_of(daily.merge_chunked_series(spark, small_dir), ["series_id", "date", "value"])
    assert same_rows(rows_of(out, ["series_id", "date", "value"]), expected)
    assert same_rows(rows_of(again, ["series_id", "date", "value"]), expected)


def test_daily_upsert_is_idempotent(spark, small_dir, scratch):
    obs = spark.read.parquet(f"{small_dir}/daily_obs.parquet")
    path = str(scratch / "idempotent-daily")
    jobs.upsert_daily(spark, path, obs)
    first = spark_rows(jobs.daily_table(spark, path).read())[1]
    jobs.upsert_daily(spark, path, obs)
    assert same_rows(spark_rows(jobs.daily_table(spark, path).read())[1], first)


def test_monthly_mean_restart(spark, small_dir, folders):
    landing, table, ckpt = folders
    rest = land_in_parts(small_dir, "daily_obs", landing, 5, 2)
    jobs.stream_monthly_mean(spark, str(landing), table, ckpt, max_files_per_trigger=2)
    finish_landing(rest, landing)
    out = jobs.stream_monthly_mean(spark, str(landing), table, ckpt, max_files_per_trigger=2)
    expected = monthly_mean(clean_daily(spark, small_dir), count="days")
    assert same_rows(rows_of(out, ["series_id", "month", "avg", "days"]),
                     rows_of(expected, ["series_id", "month", "avg", "days"]))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_payload_decode_restart(spark, request, which, folders):
    small_dir = request.getfixturevalue(which)
    landing, table, ckpt = folders
    rest = land_in_parts(small_dir, "payloads", landing, 4, 2)
    jobs.stream_payload_decode(spark, str(landing), table, ckpt, max_files_per_trigger=1)
    finish_landing(rest, landing)
    out = jobs.stream_payload_decode(spark, str(landing), table, ckpt, max_files_per_trigger=1)
    cols = ["payload_id", "series_id", "pos", "date", "value"]
    assert same_rows(rows_of(out, cols), rows_of(rates.decode_daily_series(spark, small_dir), cols))
    quarantined = jobs.read_payload_quarantine(spark, table)
    validation = rates.classify_payloads(spark.read.parquet(f"{small_dir}/payloads.parquet"))
    bad = validation.where("shape = 'records' AND status <> 'ok'")
    assert same_rows(rows_of(quarantined, ["payload_id", "status"]), rows_of(bad, ["payload_id", "status"]))


def test_streams_read_tables_landed_as_folders(spark, folders):
    landing, table, ckpt = folders
    # One record and one body, made up for this test.
    record = "1L, 2L, 0, '05/01/2024', '1.5', timestamp_ntz'2025-01-01 00:00:00'"
    body = """7L, 2L, 1L, 'records', timestamp_ntz'2025-01-01 00:00:00', 'json', '[{"data": "05/01/2024", "valor": "1.5"}]'"""
    for name, row in (("daily_obs", record), ("payloads", body)):
        columns = spark.createDataFrame([], LANDED_SCHEMAS[name]).columns
        spark.sql(f"SELECT {row}").toDF(*columns).write.parquet(f"{landing}/{name}.parquet")
    out = jobs.stream_payload_decode(spark, str(landing), f"{table}/decoded", f"{ckpt}/decoded")
    assert [(r.payload_id, r.pos, str(r.date), r.value) for r in out.collect()] == [(7, 0, "2024-01-05", 1.5)]
    out = jobs.stream_daily_bronze(spark, str(landing), f"{table}/daily", f"{ckpt}/daily")
    assert [(r.series_id, str(r.date), r.value) for r in out.collect()] == [(1, "2024-01-05", 1.5)]


def test_payload_decode_before_anything_landed(spark, folders):
    landing, table, ckpt = folders
    landing.mkdir(parents=True)
    assert jobs.stream_payload_decode(spark, str(landing), table, ckpt).count() == 0
    assert jobs.read_payload_quarantine(spark, table).count() == 0


def test_panel_landing_exactly_once(spark, small_dir, folders):
    landing, table, ckpt = folders
    rest = land_in_parts(small_dir, "panel_obs", landing, 4, 1)
    jobs.stream_panel_landing(spark, str(landing), table, ckpt)
    finish_landing(rest, landing)
    jobs.stream_panel_landing(spark, str(landing), table, ckpt)
    out = jobs.stream_panel_landing(spark, str(landing), table, ckpt)
    expected = panel.clean_panel(spark, small_dir)
    assert same_rows(spark_rows(out)[1], rows_of(expected, out.columns))


def test_fetch_monitor_restart(spark, small_dir, folders):
    landing, table, ckpt = folders
    rest = land_in_parts(small_dir, "fetch_log", landing, 3, 1)
    # the catalogue is read as a static table from the same landing folder
    shutil.copy(f"{small_dir}/series_catalog.parquet", landing / "series_catalog.parquet")
    jobs.stream_fetch_monitor(spark, str(landing), table, ckpt)
    finish_landing(rest, landing)
    out = jobs.stream_fetch_monitor(spark, str(landing), table, ckpt)
    from sqlcheck import duckdb_rows

    _, expected = duckdb_rows(small_dir, """
        WITH log AS (SELECT DISTINCT * FROM fetch_log)
        SELECT c.shape, date_trunc('hour', l.requested_at) AS hour, count(*) AS attempts,
               count(*) FILTER (WHERE l.status <> 'ok') AS failed,
               count(*) FILTER (WHERE l.status = 'timeout') AS timeouts
        FROM log l LEFT JOIN series_catalog c USING (series_id) GROUP BY ALL""")
    assert same_rows(spark_rows(out)[1], expected)


def test_bucket_layout_is_kept_per_table(spark, small_dir, scratch):
    from seriesmart.sources.store import table_buckets

    obs = spark.read.parquet(f"{small_dir}/daily_obs.parquet")
    path = str(scratch / "bucketed-daily")
    jobs.upsert_daily(spark, path, obs.where("request_id % 2 = 0"), buckets=4)
    jobs.upsert_daily(spark, path, obs.where("request_id % 2 = 1"), buckets=9)  # ignored: layout is fixed
    assert table_buckets(spark, path) == 4
    stored = jobs.daily_table(spark, path).read()
    assert {r.bucket for r in stored.select("bucket").distinct().collect()} <= {0, 1, 2, 3}
    expected = rows_of(daily.merge_chunked_series(spark, small_dir), ["series_id", "date", "value"])
    assert same_rows(rows_of(stored, ["series_id", "date", "value"]), expected)
