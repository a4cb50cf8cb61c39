"""Feature marts: a target series explained by driver series, joined on month.

The target is the spine. Each driver is left-joined on (driver_id, month) after its own
changes are taken, and its lags are taken after the join, so lags follow the target's
rows and never see driver months outside them. No join carries a broadcast hint: both
sides grow with the number of series, and adaptive execution switches a join to a
broadcast at run time only when the measured side is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.functions.parse import month_key
from seriesmart.operators.joins import DEFAULT_BUCKETS, salted_join
from seriesmart.operators.series import add_lags, add_rolling_corr, pct_change

PAIR_KEYS = ("target_id", "driver_id")
MART_LAGS = (1, 3, 6, 12)


def mart_pairs(catalog: DataFrame, driver_series: DataFrame) -> DataFrame:
    """(target_id, driver_id) for every series in `driver_series` whose catalogue row names a
    target. `driver_series` holds a `series_id` column (for example the landed records)."""
    present = driver_series.select("series_id").distinct()
    return (
        catalog.where(F.col("target_id").isNotNull())
        .join(present, "series_id", "left_semi")
        .select("target_id", F.col("series_id").alias("driver_id"))
    )


def join_driver(
    pairs: DataFrame,
    target_rows: DataFrame,
    driver_rows: DataFrame,
    target_cols: dict[str, str],
    driver_cols: dict[str, str],
    on: str = "month",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Pairs x target rows, left-joined to the driver's rows on (driver_id, `on`).

    `target_cols` / `driver_cols` map source column -> output column. Every target row
    is kept; driver-only months vanish. One target can be explained by a large share of
    all drivers, so pairs meet target rows through a join salted by driver.
    """
    target = target_rows.select(
        F.col("series_id").alias("target_id"),
        F.col(on),
        *[F.col(s).alias(o) for s, o in target_cols.items() if s != on],
    )
    driver = driver_rows.select(
        F.col("series_id").alias("driver_id"),
        F.col(on),
        *[F.col(s).alias(o) for s, o in driver_cols.items() if s != on],
    )
    spine = salted_join(pairs, target, ["target_id"], ["driver_id"], buckets)
    return spine.join(driver, ["driver_id", on], "left")


def feature_mart(
    pairs: DataFrame,
    target_rates: DataFrame,
    driver_monthly: DataFrame,
    lags: Sequence[int] = MART_LAGS,
) -> DataFrame:
    """Gold mart: target level and changes, driver average and changes, lagged driver MoM.

    target_rates: series_id, month, level, mom, yoy. driver_monthly: series_id, month,
    avg, mom, yoy. Lags count the pair's joined rows.
    """
    joined = join_driver(
        pairs,
        target_rates,
        driver_monthly,
        {"level": "level", "mom": "mom", "yoy": "yoy"},
        {"avg": "driver_avg", "mom": "driver_mom", "yoy": "driver_yoy"},
    )
    lagged = add_lags(joined, PAIR_KEYS, "driver_mom", lags)
    return lagged.select(
        "target_id", "driver_id", "month", "level", "mom", "yoy",
        "driver_avg", "driver_mom", "driver_yoy",
        *[f"driver_mom_lag{n}" for n in lags],
    )


def response_reach(pairs: DataFrame, target_rates: DataFrame, driver_monthly: DataFrame, sources: DataFrame) -> DataFrame:
    """How many mart rows rest on each response: series_id, request_id, mart_rows.

    `sources` has the series_id, month and request_id of the daily values. A mart row rests on the
    months behind each of its driver columns: its own, those that the changes look back to, and the
    same for the lagged changes.
    """
    w = Window.partitionBy("series_id").orderBy("month")
    behind = lambda change, n: F.when(F.col(change).isNotNull(), F.array("month", F.lag("month", n).over(w)))
    monthly = driver_monthly.select(
        "series_id", "month", F.array("month").alias("own"), behind("mom", 1).alias("mom_months"), behind("yoy", 12).alias("yoy_months"))
    joined = join_driver(pairs, target_rates, monthly, {}, {c: c for c in ("own", "mom_months", "yoy_months")})
    lagged = add_lags(joined, PAIR_KEYS, "mom_months", MART_LAGS)
    parts = ["own", "mom_months", "yoy_months", *[f"mom_months_lag{n}" for n in MART_LAGS]]
    rests_on = lagged.select(
        "target_id", F.col("driver_id").alias("series_id"), F.col("month").alias("mart_month"),
        F.explode(F.array_distinct(F.flatten(F.array_compact(F.array(*parts))))).alias("month"))
    rows = rests_on.join(sources.distinct(), ["series_id", "month"]).select("target_id", "series_id", "request_id", "mart_month").distinct()
    return rows.groupBy("series_id", "request_id").agg(F.count(F.lit(1)).alias("mart_rows"))


def month_key_mart(pairs: DataFrame, target_rates: DataFrame, driver_monthly: DataFrame) -> DataFrame:
    """Flat mart without lags, joined on the `yyyy-MM` month key.

    target_rates: series_id, month, rate, mom, yoy, month_key. driver_monthly: series_id,
    month, avg, mom, yoy.
    """
    driver = driver_monthly.withColumn("month_key", month_key("month")).drop("month")
    joined = join_driver(
        pairs,
        target_rates,
        driver,
        {"month": "month", "rate": "rate", "mom": "rate_mom", "yoy": "rate_yoy"},
        {"avg": "driver_avg", "mom": "driver_mom", "yoy": "driver_yoy"},
        on="month_key",
    )
    return joined.select(
        "target_id", "driver_id", "month", "rate", "rate_mom", "rate_yoy", "month_key",
        "driver_avg", "driver_mom", "driver_yoy",
    )


def driver_coverage(mart: DataFrame) -> DataFrame:
    """Per pair: target months, months the driver covers, their ratio and the first miss."""
    return mart.groupBy(*PAIR_KEYS).agg(
        F.count(F.lit(1)).alias("target_months"),
        F.count("driver_avg").alias("driver_months"),
        F.min(F.when(F.col("driver_avg").isNull(), F.col("month"))).alias("first_missing"),
    ).select(
        *PAIR_KEYS, "target_months", "driver_months",
        (F.col("driver_months") / F.col("target_months")).alias("coverage"),
        "first_missing",
    )


def comovement_report(mart: DataFrame, window: int = 24) -> DataFrame:
    """Per pair and month: both YoY changes and the rolling correlation of both MoM changes."""
    out = add_rolling_corr(mart, PAIR_KEYS, "mom", "driver_mom", window, f"corr{window}")
    return out.select(*PAIR_KEYS, "month", "yoy", "driver_yoy", f"corr{window}")


def yearly_mart(mart: DataFrame, driver_country: DataFrame, country_values: DataFrame) -> DataFrame:
    """Yearly means of level and driver per pair with their change on the calendar year before,
    beside a yearly value of the driver's country.

    driver_country: driver_id, country_id. country_values: country_id, year, tax_to_gdp, at most
    one row for each country and year.
    """
    yearly = mart.groupBy(*PAIR_KEYS, F.year("month").alias("year")).agg(
        F.avg("level").alias("level_avg"), F.avg("driver_avg").alias("driver_avg"))
    by_year = Window.partitionBy(*PAIR_KEYS).orderBy("year").rangeBetween(-1, -1)
    change = lambda c: pct_change(F.col(c), F.max(c).over(by_year))
    rows = yearly.select(
        *PAIR_KEYS, "year", "level_avg", change("level_avg").alias("level_change"),
        "driver_avg", change("driver_avg").alias("driver_change"))
    return rows.join(driver_country, "driver_id", "left").join(country_values, ["country_id", "year"], "left").select(
        *PAIR_KEYS, "year", "level_avg", "level_change", "driver_avg", "driver_change", "country_id", "tax_to_gdp")
