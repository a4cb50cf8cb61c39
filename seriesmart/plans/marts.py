"""Mart jobs: the Gold feature mart and what is computed on top of it.

A mart pair is a daily driver series and the monthly target series its catalogue row
names. The target side comes from period-map payloads, the driver side from landed
daily records, both reduced to monthly rows before they meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.functions.parse import month_floor, strip_ws
from seriesmart.operators import mart as mart_ops
from seriesmart.operators import stats
from seriesmart.operators.clean import date_in_range
from seriesmart.operators.series import daily_to_monthly as to_monthly
from seriesmart.operators.series import EARLIEST_ORDER, add_changes, is_valid_record, merge_earliest_valid, parse_daily_records
from seriesmart.plans.daily import clean_daily
from seriesmart.plans.panel import snapshot_rows
from seriesmart.plans.rates import index_rates, trailing_rates_from
from seriesmart.sources.landed import Landing
from seriesmart.sources.store import new_run_dir, read_csv, write_csv

MART_WINDOW = ("2010-01-01", "2025-12-31")


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    return mart_ops.mart_pairs(land.series_catalog, land.daily_obs)


def driver_monthly(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Monthly driver averages with MoM and YoY, from daily dates in [start, end]."""
    return to_monthly(clean_daily(spark, data_dir, start, end))


def feature_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's monthly averages left-joined to its target's index rates (2010-2025),
    plus the driver's MoM lagged 1, 3, 6 and 12 rows."""
    return mart_ops.feature_mart(
        pairs(spark, data_dir),
        index_rates(spark, data_dir),
        driver_monthly(spark, data_dir, *MART_WINDOW),
    )


def comovement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair and month: both YoY changes and the 24-row rolling correlation of MoM."""
    return mart_ops.comovement_report(feature_mart(spark, data_dir), 24)


def driver_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair: how many target months the driver covers and the first it misses."""
    return mart_ops.driver_coverage(feature_mart(spark, data_dir))


def lead_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair: correlation of the target's MoM with the driver's MoM 0 to 12 rows earlier."""
    return stats.lead_lag_profile(feature_mart(spark, data_dir), 12)


def mart_lag_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair: least-squares fit of target MoM on the driver's lagged MoM (1, 3, 6, 12)."""
    return stats.lag_regression(feature_mart(spark, data_dir))


def target_mom_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair: next month's target MoM predicted from the pair's fitted lag regression
    and the latest driver changes."""
    mart = feature_mart(spark, data_dir)
    return stats.lag_nowcast(mart, stats.lag_regression(mart))


KNOWN_SUMS_SCHEMA = "series_id bigint, month date, known date, total double, days bigint"


def nowcast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month's nowcast replayed on what was known when the month began, with its error
    against the change later observed.

    The monthly sums that all replays start from are stored once, under the checkpoint root, so
    daily records are merged only once.
    """
    land = Landing(spark, data_dir)
    last = f"{MART_WINDOW[1][:7]}-01"
    daily = merge_earliest_valid(
        land.daily_obs, ("value", "fetched_at"), date_in_range("date", *MART_WINDOW), by_month=True)
    path = new_run_dir(spark, "nowcast_backtest")
    stats.known_sums(daily).write.parquet(path)
    sums = spark.read.schema(KNOWN_SUMS_SCHEMA).parquet(path)
    return stats.nowcast_backtest(
        pairs(spark, data_dir), index_rates(spark, data_dir), stats.known_monthly(sums, last), last)


def yearly_mart(spark: SparkSession, data_dir: str, indicator: str = "GOV.TXR.PCT") -> DataFrame:
    """The mart by calendar year, with the tax revenue share of each driver's country."""
    tax = snapshot_rows(spark, data_dir).where(F.col("indicator_id") == indicator).select(
        "country_id", "year", F.col("value").alias("tax_to_gdp"))
    country = Landing(spark, data_dir).series_catalog.select(
        F.col("series_id").alias("driver_id"), F.upper(strip_ws("country_id")).alias("country_id"))
    return mart_ops.yearly_mart(feature_mart(spark, data_dir), country, tax)


def driver_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of MoM for every two drivers of the same target over shared months."""
    monthly = to_monthly(clean_daily(spark, data_dir)).where(F.col("mom").isNotNull())
    groups = pairs(spark, data_dir).select(F.col("driver_id").alias("series_id"), "target_id")
    return stats.pair_correlation(monthly.select("series_id", "month", "mom"), groups, 24)


def relationship_break(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair: the month in which the driver's link with the target changed most."""
    return stats.relationship_break(feature_mart(spark, data_dir))


SHARES_SCHEMA = "series_id bigint, month date, request_id bigint, winning_values bigint, sole_values bigint, total double"


def response_shares(obs: DataFrame) -> DataFrame:
    """What each response gives to a month of the clean daily series: how many values, how many
    that no other response has, and their sum. Few dates come in many records, so these are dealt
    out by date before they are merged."""
    ok = is_valid_record()
    request = F.when(ok, F.col("request_id"))
    won = parse_daily_records(obs).repartition("series_id", "date").groupBy("series_id", "date").agg(
        F.min_by(F.struct("request_id", "value"), F.when(ok, F.struct(*EARLIEST_ORDER))).alias("won"),
        F.min(request).alias("lowest"), F.max(request).alias("highest")).where(F.col("won").isNotNull())
    return won.groupBy("series_id", month_floor("date").alias("month"), F.col("won.request_id").alias("request_id")).agg(
        F.count(F.lit(1)).alias("winning_values"),
        F.count(F.when(F.col("lowest") == F.col("highest"), 1)).alias("sole_values"),
        F.sum("won.value").alias("total"))


def response_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What rests on each landed daily response: its winning values, those that no other response
    has, and the mart rows computed from them.

    What each response gives to a month is stored once, under the checkpoint root, as the counts
    and the mart's monthly averages all come from it. The records themselves are merged only once.
    """
    obs = Landing(spark, data_dir).daily_obs
    records = obs.select("series_id", "request_id", "pos").repartition("request_id", "pos").distinct().groupBy(
        "series_id", "request_id").agg(F.count(F.lit(1)).alias("records"))
    path = new_run_dir(spark, "response_impact")
    response_shares(obs).write.parquet(path)
    shares = spark.read.schema(SHARES_SCHEMA).parquet(path)
    values = shares.groupBy("series_id", "request_id").agg(
        F.sum("winning_values").alias("winning_values"), F.sum("sole_values").alias("sole_values"))
    in_mart = shares.where(date_in_range("month", *MART_WINDOW))
    monthly = in_mart.groupBy("series_id", "month").agg((F.sum("total") / F.sum("winning_values")).alias("avg"))
    reach = mart_ops.response_reach(
        pairs(spark, data_dir), index_rates(spark, data_dir), add_changes(monthly),
        in_mart.select("series_id", "month", "request_id"))
    keys = ["series_id", "request_id"]
    return records.join(values, keys, "left").join(reach, keys, "left").select(
        *keys, "records", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("winning_values", "sole_values", "mart_rows")])


FLAT_MONTHLY_SCHEMA = "series_id bigint, month date, avg double, mom double, yoy double, month_key string"
FLAT_RATES_SCHEMA = "series_id bigint, month date, rate double, mom double, yoy double, month_key string"
FLAT_MART_SCHEMA = (
    "target_id bigint, driver_id bigint, month date, rate double, rate_mom double, "
    "rate_yoy double, month_key string, driver_avg double, driver_mom double, driver_yoy double"
)


def default_extract_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/seriesmart_extracts"


def flat_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the flat CSV extracts and return the month-key mart read back from CSV.

    Writes, each fully replaced: `driver_monthly` (all history), `trailing_rates` and
    `mart` (pairs joined on the month key, no lags) under `out_dir`. The mart is built from the
    other two as stored, so daily records are merged and response bodies decoded only once.
    """
    out_dir = (out_dir or default_extract_dir(spark)).rstrip("/")
    land = Landing(spark, data_dir)
    write_csv(
        driver_monthly(spark, data_dir).select(
            "series_id", "month", "avg", "mom", "yoy", F.date_format("month", "yyyy-MM").alias("month_key")),
        f"{out_dir}/driver_monthly",
    )
    write_csv(trailing_rates_from(land.payloads), f"{out_dir}/trailing_rates")
    monthly = read_csv(spark, f"{out_dir}/driver_monthly", FLAT_MONTHLY_SCHEMA)
    rates = read_csv(spark, f"{out_dir}/trailing_rates", FLAT_RATES_SCHEMA)
    write_csv(mart_ops.month_key_mart(pairs(spark, data_dir), rates, monthly), f"{out_dir}/mart")
    return read_csv(spark, f"{out_dir}/mart", FLAT_MART_SCHEMA)
