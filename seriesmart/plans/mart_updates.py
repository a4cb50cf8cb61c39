"""Keeping a stored Gold mart current: from newly landed responses to the mart rows they change.

The earliest valid record of a date or month wins, so a later response changes a series only
where it brings dates or months that had none. Everything in the mart looks back only (changes
against earlier rows, lags), so a pair's rows can change from its first new month on. Series
without new responses are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.functions.parse import month_floor
from seriesmart.operators import mart as mart_ops
from seriesmart.operators.clean import date_in_range
from seriesmart.operators.mart import PAIR_KEYS
from seriesmart.operators.series import add_changes, daily_to_monthly, merge_earliest_valid, pick_winner
from seriesmart.plans.marts import MART_WINDOW
from seriesmart.plans.rates import INDEX_YEARS, rates_from_levels
from seriesmart.sources import payloads as pl
from seriesmart.sources.landed import Landing
from seriesmart.sources.store import KeyedTable, new_run_dir

MART_KEYS = (*PAIR_KEYS, "month")
MART_VALUES = (
    "level", "mom", "yoy", "driver_avg", "driver_mom", "driver_yoy",
    "driver_mom_lag1", "driver_mom_lag3", "driver_mom_lag6", "driver_mom_lag12",
)
MART_TABLE_SCHEMA = (
    "target_id bigint, driver_id bigint, month date, "
    + "".join(f"{c} double, " for c in MART_VALUES) + "refresh bigint, year int"
)


def mart_table(spark: SparkSession, path: str) -> KeyedTable:
    """The stored mart at `path`; `refresh` numbers the merge that a row came from."""
    return KeyedTable(spark, path, MART_TABLE_SCHEMA, ("year",))


def merge_mart_rows(table: KeyedTable, rows: DataFrame, refresh: int) -> None:
    """Put new and changed mart rows into the stored mart. Doing so again changes nothing."""
    keys = (*MART_KEYS, "year")
    numbered = rows.select(*MART_KEYS, *MART_VALUES, F.lit(refresh).cast("long").alias("refresh"), F.year("month").alias("year"))
    table.merge(
        numbered, lambda df: pick_winner(df, keys, ("refresh",), (*MART_VALUES, "refresh"), latest=True), keys, reduced=True)


def _levels(payloads: DataFrame) -> DataFrame:
    """series_id, month, level of index series, and when each level was first fetched."""
    rows = pl.decode_period_map(payloads, *INDEX_YEARS, extra=("fetched_at",))
    order = ("fetched_at", "payload_id")
    return pick_winner(rows, ("series_id", "month"), order, ("value", "fetched_at")).withColumnRenamed("value", "level")


def _differs(new: Column, old: Column, tolerance: float = 1e-9) -> Column:
    far = F.abs(new - old) > tolerance * F.greatest(F.lit(1.0), F.abs(new))
    return (new.isNull() != old.isNull()) | F.coalesce(far, F.lit(False))


def changed_mart_rows(
    stored: DataFrame, catalog: DataFrame, obs: DataFrame, payloads: DataFrame, since: str
) -> DataFrame:
    """The mart rows that responses fetched after `since` add to the `stored` mart or change in
    it, with `change` saying which."""
    new = F.col("fetched_at") > F.lit(since).cast("timestamp_ntz")
    as_driver, as_target = (lambda df, c=c: df.withColumnRenamed("series_id", c) for c in ("driver_id", "target_id"))

    # Pairs with anything newly fetched on either side.
    fetched = obs.where(new).select("series_id").union(
        payloads.where(new & (F.col("shape") == "period_map")).select("series_id")).distinct()
    all_pairs = mart_ops.mart_pairs(catalog, obs)
    pairs = all_pairs.join(as_driver(fetched), "driver_id", "left_semi").select(*PAIR_KEYS).union(
        all_pairs.join(as_target(fetched), "target_id", "left_semi").select(*PAIR_KEYS)).distinct()

    # Their series, with the first month in which each has something new.
    own_obs = obs.join(pairs.select(F.col("driver_id").alias("series_id")).distinct(), "series_id", "left_semi")
    own_maps = payloads.join(pairs.select(F.col("target_id").alias("series_id")).distinct(), "series_id", "left_semi")
    daily = merge_earliest_valid(own_obs, ("value", "fetched_at"), date_in_range("date", *MART_WINDOW))
    monthly = add_changes(daily.groupBy("series_id", month_floor("date").alias("month")).agg(
        F.avg("value").alias("avg"), F.max(new).alias("new")))
    levels = _levels(own_maps)
    first = lambda df, flag: df.groupBy("series_id").agg(F.min(F.when(flag, F.col("month"))).alias("first"))
    # A driver that had no records before brings all of its rows.
    unknown = own_obs.groupBy("series_id").agg((F.min("fetched_at") > F.lit(since).cast("timestamp_ntz")).alias("unknown"))
    start = (
        pairs.join(as_driver(unknown), "driver_id")
        .join(as_driver(first(monthly, F.col("new"))).withColumnRenamed("first", "driver_first"), "driver_id", "left")
        .join(as_target(first(levels, new)).withColumnRenamed("first", "target_first"), "target_id", "left")
        .select(*PAIR_KEYS, F.when(F.col("unknown"), F.lit("0001-01-01").cast("date")).otherwise(
            F.least("driver_first", "target_first")).alias("start"))
        .where(F.col("start").isNotNull())
    )

    rebuilt = mart_ops.feature_mart(start.select(*PAIR_KEYS), rates_from_levels(levels), monthly)
    rows = rebuilt.join(start, list(PAIR_KEYS)).where(F.col("month") >= F.col("start"))
    old = stored.select(*MART_KEYS, F.struct(*MART_VALUES).alias("old"))
    differs = F.lit(False)
    for c in MART_VALUES:
        differs = differs | _differs(F.col(c), F.col("old").getField(c))
    change = F.when(F.col("old").isNull(), "added").when(differs, "changed")
    return rows.join(old, list(MART_KEYS), "left").select(*MART_KEYS, change.alias("change"), *MART_VALUES).where(
        F.col("change").isNotNull())


def mart_incremental_refresh(
    spark: SparkSession, data_dir: str, since: str = "2026-01-01 00:00:00", path: str | None = None
) -> DataFrame:
    """Bring the stored mart up to date with responses fetched after `since`, and return the rows
    that are new or changed.

    A mart that isn't stored yet is first built from the responses fetched by then.
    """
    land = Landing(spark, data_dir)
    table = mart_table(spark, path or new_run_dir(spark, "mart"))
    if not table.version():
        by_then = F.col("fetched_at") <= F.lit(since).cast("timestamp_ntz")
        obs = land.daily_obs.where(by_then)
        daily = merge_earliest_valid(obs, within=date_in_range("date", *MART_WINDOW))
        merge_mart_rows(table, mart_ops.feature_mart(
            mart_ops.mart_pairs(land.series_catalog, obs), rates_from_levels(_levels(land.payloads.where(by_then))),
            daily_to_monthly(daily)), 0)
    # Written once, for the merge and for the caller.
    changes = changed_mart_rows(table.read(), land.series_catalog, land.daily_obs, land.payloads, since)
    folder = new_run_dir(spark, "mart-changes")
    changes.write.parquet(folder)
    changes = spark.read.schema(changes.schema).parquet(folder)
    merge_mart_rows(table, changes, table.version())
    return changes
