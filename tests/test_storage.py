"""Stored layers: reruns give identical tables, a stopped refresh resumes to the same end
state, upserts are order-free and idempotent, and CSV extracts round-trip."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seriesmart.operators.mart import month_key_mart
from seriesmart.plans import daily, marts, refresh
from seriesmart.plans.rates import trailing_rates_from
from seriesmart.sources.landed import Landing
from seriesmart.sources.store import KeyedTable, Lake, read_csv, write_csv
from sqlcheck import same_rows, spark_rows


def table_rows(lake, name):
    return spark_rows(lake.read(name))[1]


def test_layered_refresh_rerun_and_resume(spark, small_dir):
    lake = Lake(spark, "layers_test")
    gold = refresh.layered_refresh(spark, small_dir, lake)
    assert same_rows(spark_rows(gold)[1], spark_rows(marts.feature_mart(spark, small_dir))[1])
    first = {t: table_rows(lake, t) for t in refresh.LAYER_TABLES}
    assert first["bronze_panel"] and all(r for r in first.values())
    refresh.layered_refresh(spark, small_dir, lake)
    for t in refresh.LAYER_TABLES:
        assert same_rows(table_rows(lake, t), first[t]), t

    # A stopped run: silver_rates left half written (no completion stamp), gold missing.
    half = lake.read("silver_rates").limit(3)
    lake.overwrite(spark.createDataFrame(half.collect(), half.schema), "silver_rates")
    spark.sql(f"DROP TABLE {lake.name('gold_mart')}")
    kept_files = sorted(lake.read("bronze_daily").inputFiles())
    resumed = refresh.resume_layered_refresh(spark, small_dir, lake)
    assert sorted(lake.read("bronze_daily").inputFiles()) == kept_files  # reused, not rebuilt
    for t in refresh.LAYER_TABLES:
        assert same_rows(table_rows(lake, t), first[t]), t
    assert same_rows(spark_rows(resumed)[1], first["gold_mart"])


def test_tables_survive_stopped_writes_and_new_catalogs(spark, small_dir, scratch):
    lake = Lake(spark, "restart_test")
    # A folder that a stopped first write left behind, unknown to the catalog.
    spark.range(3).write.parquet(f"{lake.folder()}/numbers")
    assert lake.overwrite(spark.range(5), "numbers", "one").count() == 5
    spark.sql(f"DROP TABLE {lake.name('numbers')}")  # what a session with a new catalog sees
    assert lake.read("numbers").count() == 5 and lake.current("numbers")["run"] == "one"
    assert lake.overwrite(lake.read("numbers").where("id > 1"), "numbers").count() == 3


def test_resume_notices_changed_inputs(spark, small_dir, scratch):
    folder = str(scratch / "changing")
    for name in refresh.INPUTS:
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    before = refresh.input_fingerprint(spark, folder)
    assert refresh.input_fingerprint(spark, folder) == before
    spark.read.parquet(f"{small_dir}/daily_obs.parquet").limit(9).write.mode("overwrite").parquet(f"{folder}/daily_obs.parquet")
    assert refresh.input_fingerprint(spark, folder) != before


def test_latest_merge_in_any_batches(spark, small_dir, scratch):
    obs = spark.read.parquet(f"{small_dir}/daily_obs.parquet")
    expected = spark_rows(daily.daily_latest_merge(spark, small_dir, str(scratch / "latest-one")))[1]
    table = daily.latest_table(spark, str(scratch / "latest-batches"))
    batches = [obs.where(F.pmod(F.col("request_id"), 3) == k) for k in (2, 0, 1)]
    for b in batches + [batches[1]]:  # out of order, and one batch applied twice
        daily.upsert_latest(table, b)
    assert same_rows(spark_rows(daily.latest_values(table.read()))[1], expected)


def test_flat_refresh_extracts(spark, small_dir, scratch):
    out_dir = str(scratch / "extracts")
    first = spark_rows(marts.flat_refresh(spark, small_dir, out_dir))[1]
    second = spark_rows(marts.flat_refresh(spark, small_dir, out_dir))[1]
    assert first and same_rows(first, second)
    monthly = spark.read.option("header", "true").csv(f"{out_dir}/driver_monthly")
    assert monthly.columns == ["series_id", "month", "avg", "mom", "yoy", "month_key"]
    assert monthly.count() == daily.daily_to_monthly(spark, small_dir).count()
    text = spark.read.text(f"{out_dir}/trailing_rates").collect()
    assert text[0].value.startswith("series_id,month,rate,mom,yoy,month_key")
    assert any(",," in r.value for r in text)  # NULL written as an empty field


def test_flat_mart_equals_one_built_without_extracts(spark, odd_dir, scratch):
    """Also with nulls, repeated rows and repeated keys in the landed tables."""
    got = marts.flat_refresh(spark, odd_dir, str(scratch / "extracts_odd"))
    direct = month_key_mart(
        marts.pairs(spark, odd_dir), trailing_rates_from(Landing(spark, odd_dir).payloads), marts.driver_monthly(spark, odd_dir))
    rows = spark_rows(got)[1]
    assert rows and same_rows(rows, spark_rows(direct)[1])


def test_extracts_keep_numbers_exactly(spark, scratch):
    rows = [(None, None), (1, 0.1 + 0.2), (2, 5e-324), (3, -0.0), (4, float("inf")), (5, float("-inf")), (6, float("nan"))]
    path, schema = str(scratch / "numbers"), "id bigint, value double"
    write_csv(spark.createDataFrame(rows, schema), path)
    assert sorted(map(repr, map(tuple, read_csv(spark, path, schema).collect()))) == sorted(map(repr, rows))


def test_quarantine_tables_are_written(spark, small_dir):
    lake = Lake(spark, "quality_test")
    rejected = daily.daily_quarantine(spark, small_dir, lake)
    accepted = lake.read("daily_accepted")
    distinct = spark.read.parquet(f"{small_dir}/daily_obs.parquet").select("request_id", "pos").distinct()
    assert rejected.count() + accepted.count() == distinct.count()
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= {"bad_date", "bad_value"}


def test_quarantine_of_odd_records(spark, scratch):
    """Every (request, position) is in one of the two tables, once, even if its copies differ or its
    response is very long. The records are made up for this test."""
    at = "timestamp_ntz'2025-01-01 00:00:00'"
    rows = spark.sql(f"""
        SELECT 1L AS series_id, 1L AS request_id, int(id) AS pos, '01/01/2024' AS data, '1.5' AS valor, {at} AS fetched_at FROM range(600)
        UNION ALL SELECT 1, 1, int(id), '01/01/2024', '1.5', {at} FROM range(300)
        UNION ALL SELECT 1, 2, 0, '01/01/2024', ' 2.5 ', {at} UNION ALL SELECT 1, 2, 0, '01/01/2024', 'n/a', {at}
        UNION ALL SELECT 1, 3, 0, '31/02/2024', '1.5', {at} UNION ALL SELECT 1, 3, 1, NULL, NULL, {at}
        UNION ALL SELECT 1, 3, 2, '01/01/2024', '', {at} UNION ALL SELECT NULL, NULL, NULL, '01/01/2024', NULL, NULL""")
    rows.write.parquet(f"{scratch}/odd-records/daily_obs.parquet")
    lake = Lake(spark, "odd_records_test")
    rejected = daily.daily_quarantine(spark, f"{scratch}/odd-records", lake)
    reasons = {(r.request_id, r.pos): (r.data, r.valor, r.reason) for r in rejected.where("request_id is null or request_id = 3").collect()}
    assert reasons == {
        (3, 0): ("31/02/2024", "1.5", "bad_date"), (3, 1): (None, None, "bad_date"), (3, 2): ("01/01/2024", "", "bad_value"),
        (None, None): ("01/01/2024", None, "bad_value")}
    both = rejected.select("request_id", "pos").unionAll(lake.read("daily_accepted").select("request_id", "pos"))
    assert both.count() == both.distinct().count() == 605


def test_a_large_partition_has_several_writers(spark, tmp_path):
    rows = spark.range(200_000).select(F.lit(2020).alias("year"), "id", F.rand(1).alias("value"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "256k")
    table = KeyedTable(spark, str(tmp_path / "table"), "id bigint, value double, year int", ("year",))
    try:
        table.merge(rows.repartition(8), lambda df: df, reduced=True)
    finally:
        spark.conf.set(size, before)
    assert len(list((tmp_path / "table" / "data").glob("run=*/year=2020/*.parquet"))) > 1
    assert table.read().distinct().count() == 200_000


def stopped(*args, **kwargs):
    raise KeyboardInterrupt("stopped here")


def test_refresh_resumes_after_a_stop_before_the_catalog_knows(spark, small_dir, monkeypatch):
    """A version that is logged but not yet in the catalog is the one that readers get."""
    lake, clean = Lake(spark, "stopped_test"), Lake(spark, "clean_test")
    refresh.layered_refresh(spark, small_dir, clean)
    for stop_at in ("bronze_daily", "silver_rates", "gold_mart"):
        # An older state of the table, then a refresh that stops right after logging the new one.
        old = clean.read(stop_at)
        lake.overwrite(old.limit(3), stop_at, "old")
        point = Lake._point

        def until(self, table, path):
            return stopped() if table == stop_at else point(self, table, path)

        monkeypatch.setattr(Lake, "_point", until)
        with pytest.raises(KeyboardInterrupt):
            refresh.run_layers(spark, small_dir, lake, "new", resume=True)
        monkeypatch.setattr(Lake, "_point", point)
        assert lake.read(stop_at, "old").count() == 3
        refresh.resume_layered_refresh(spark, small_dir, lake, "new")
        assert same_rows(table_rows(lake, stop_at), table_rows(clean, stop_at)), stop_at
    for t in refresh.LAYER_TABLES:
        assert same_rows(table_rows(lake, t), table_rows(clean, t)), t
    with pytest.raises(ValueError):
        lake.read("gold_mart", "never run")


@pytest.mark.parametrize("step", ["write", "switch"])
def test_a_stopped_merge_loses_nothing(spark, small_dir, scratch, monkeypatch, step):
    obs = spark.read.parquet(f"{small_dir}/daily_obs.parquet")
    first, second = obs.where("request_id % 2 = 0"), obs.where("request_id % 2 = 1")
    table = daily.latest_table(spark, str(scratch / f"stopped-{step}"))
    daily.upsert_latest(table, first)
    before = spark_rows(daily.latest_values(table.read()))[1]
    with monkeypatch.context() as patch:
        if step == "switch":
            patch.setattr(KeyedTable, "_switch", stopped)
        else:
            patch.setattr(daily, "_latest_reduce", lambda df: stopped())
        with pytest.raises(KeyboardInterrupt):
            daily.upsert_latest(table, second)
    assert same_rows(spark_rows(daily.latest_values(table.read()))[1], before)
    daily.upsert_latest(table, second)
    expected = spark_rows(daily.daily_latest_merge(spark, small_dir, str(scratch / f"whole-{step}")))[1]
    assert same_rows(spark_rows(daily.latest_values(table.read()))[1], expected)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_rollback_and_versions(spark, request, which, scratch):
    data_dir = request.getfixturevalue(which)
    path = str(scratch / f"rollback-{which}")
    obs = spark.read.parquet(f"{data_dir}/daily_obs.parquet")
    good = F.col("fetched_at") <= F.lit("2026-01-01").cast("timestamp_ntz")
    values = lambda t, v=None: spark_rows(daily.latest_values(t.read(v)))[1]
    fresh = lambda rows, name: (t := daily.latest_table(spark, f"{path}-{name}"), daily.upsert_latest(t, rows), values(t))[2]
    only_good, everything = fresh(obs.where(good), "good"), fresh(obs, "all")

    assert same_rows(spark_rows(daily.daily_table_rollback(spark, data_dir, path=path))[1], only_good)
    table = daily.latest_table(spark, path)
    daily.upsert_latest(table, obs.where(~good))
    assert same_rows(values(table), everything)
    version = table.version()
    table.restore(1)
    assert same_rows(values(table), only_good) and same_rows(values(table, version), everything)
    # Files in use stay, and so do those of other writers.
    assert daily.latest_table(spark, path).remove_unused() == []
    assert len(table.remove_unused()) == 1
    assert same_rows(values(table), only_good)
