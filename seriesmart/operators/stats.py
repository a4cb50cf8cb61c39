"""Statistics over marts: lead/lag correlation, per-pair lag regression and nowcasts.

Everything is reduced with Spark aggregates first. The regression aggregates the
sufficient statistics of each pair (means and co-moments, computed with Spark's stable
`covar_pop`), so only one small row per pair reaches numpy, in `mapInPandas`, to solve a
4 x 4 system; raw mart rows never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.operators.joins import salted_join
from seriesmart.operators.mart import PAIR_KEYS
from seriesmart.operators.series import add_lags, pct_change, pearson

LAG_COLUMNS = ("driver_mom_lag1", "driver_mom_lag3", "driver_mom_lag6", "driver_mom_lag12")
COEF_NAMES = ("b_lag1", "b_lag3", "b_lag6", "b_lag12")


def lead_lag_profile(mart: DataFrame, max_lag: int = 12, min_rows: int = 3) -> DataFrame:
    """Per pair and lag k (0..max_lag): correlation of the target's MoM at row i with the
    driver's MoM at row i-k, over rows where both exist. NULL when n < min_rows or when
    either side is constant.

    All lags come from one window; the 13 lagged values are unpivoted with `inline` and
    reduced by one hash aggregation keyed by (pair, lag).
    """
    w = Window.partitionBy(*PAIR_KEYS).orderBy("month")
    wide = mart.select(
        *PAIR_KEYS, "mom",
        *[
            (F.col("driver_mom") if k == 0 else F.lag("driver_mom", k).over(w)).alias(f"_x{k}")
            for k in range(max_lag + 1)
        ],
    )
    lagged = [F.struct(F.lit(k).alias("lag"), F.col(f"_x{k}").alias("x")) for k in range(max_lag + 1)]
    long = wide.select(*PAIR_KEYS, "mom", F.inline(F.array(*lagged)))
    both = F.col("mom").isNotNull() & F.col("x").isNotNull()
    agg = long.groupBy(*PAIR_KEYS, "lag").agg(
        F.count(F.when(both, 1)).alias("n"),
        pearson(F.col("x"), F.col("mom")).alias("corr"),
    )
    return agg.select(
        *PAIR_KEYS, F.col("lag").cast("int"), "n",
        F.when(F.col("n") >= min_rows, F.col("corr")).alias("corr"),
    )


def _moment_aggs(y: str, xs: Sequence[str]) -> list:
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(y).alias("my"), F.var_pop(y).alias("vyy")]
    aggs += [F.avg(x).alias(f"m{i}") for i, x in enumerate(xs)]
    for i, xi in enumerate(xs):
        for j in range(i, len(xs)):
            aggs.append(F.covar_pop(xi, xs[j]).alias(f"c{i}_{j}"))
        aggs.append(F.covar_pop(xi, y).alias(f"cy{i}"))
    return aggs


def _solve_batches(k: int, min_rows: int, keys: Sequence[str], coef_names: Sequence[str]):
    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = pdf[list(keys) + ["n"]].copy()
            coefs = np.full((len(pdf), k), np.nan)
            intercept = np.full(len(pdf), np.nan)
            r2 = np.full(len(pdf), np.nan)
            sxx = pdf[[f"c{min(i, j)}_{max(i, j)}" for i in range(k) for j in range(k)]].to_numpy(float).reshape(-1, k, k)
            sxy = pdf[[f"cy{i}" for i in range(k)]].to_numpy(float)
            sd = np.sqrt(np.clip(np.diagonal(sxx, axis1=1, axis2=2), 0.0, None))
            use = np.flatnonzero((pdf["n"].to_numpy() >= min_rows) & (sd > 0).all(axis=1))
            corr = sxx[use] / (sd[use, :, None] * sd[use, None, :])
            use = use[np.linalg.matrix_rank(corr) == k]
            if len(use):
                b = np.linalg.solve(sxx[use], sxy[use, :, None])[:, :, 0]
                means = pdf[[f"m{i}" for i in range(k)]].to_numpy(float)[use]
                vyy = pdf["vyy"].to_numpy(float)[use]
                coefs[use] = b
                intercept[use] = pdf["my"].to_numpy(float)[use] - (b * means).sum(axis=1)
                varied = vyy > 0
                r2[use[varied]] = 1.0 - (vyy - (b * sxy[use]).sum(axis=1))[varied] / vyy[varied]
            out["intercept"] = intercept
            for i, name in enumerate(coef_names):
                out[name] = coefs[:, i]
            out["r2"] = r2
            yield out

    return solve


def lag_regression(
    mart: DataFrame,
    y: str = "mom",
    xs: Sequence[str] = LAG_COLUMNS,
    coef_names: Sequence[str] = COEF_NAMES,
    min_rows: int = 10,
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Least-squares fit of `y` on the lag columns plus an intercept, per pair (or other `keys`).

    Uses rows where y and every x are present. Coefficients and r2 are NULL when there
    are fewer than `min_rows` rows or the fit is not unique (a constant or collinear
    regressor); r2 is NULL when y is constant.
    """
    complete = mart.where(F.col(y).isNotNull())
    for x in xs:
        complete = complete.where(F.col(x).isNotNull())
    moments = complete.groupBy(*keys).agg(*_moment_aggs(y, xs))
    schema = (
        ", ".join(f"{k} {mart.schema[k].dataType.simpleString()}" for k in keys)
        + ", n bigint, intercept double, "
        + ", ".join(f"{c} double" for c in coef_names)
        + ", r2 double"
    )
    solved = moments.mapInPandas(_solve_batches(len(xs), min_rows, keys, coef_names), schema)
    # numpy marks "no fit" with NaN; the table uses NULL.
    return solved.select(
        *keys, "n",
        *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in ("intercept", *coef_names, "r2")],
    )


def lag_nowcast(mart: DataFrame, fit: DataFrame, lags: Sequence[int] = (1, 3, 6, 12)) -> DataFrame:
    """Next month's change of each target predicted by each pair's fitted lag regression.

    For the month after the pair's last mart row, lag n is the driver MoM n-1 rows before
    that last row, which is already known. The prediction is NULL when the fit is missing
    or a needed driver change is absent.
    """
    w = Window.partitionBy(*PAIR_KEYS).orderBy("month")
    known = mart.select(
        *PAIR_KEYS, "month",
        *[
            (F.col("driver_mom") if n == 1 else F.lag("driver_mom", n - 1).over(w)).alias(f"x{n}")
            for n in lags
        ],
        F.row_number().over(w.orderBy(F.col("month").desc())).alias("_back"),
    )
    last = known.where(F.col("_back") == 1).drop("_back")
    joined = last.join(fit, list(PAIR_KEYS))
    pred = F.col("intercept")
    for n, coef in zip(lags, COEF_NAMES):
        pred = pred + F.col(coef) * F.col(f"x{n}")
    return joined.select(
        *PAIR_KEYS,
        F.col("month").alias("last_month"),
        F.add_months("month", 1).alias("month"),
        pred.alias("predicted_mom"),
        "n", "r2",
    )


def known_sums(daily: DataFrame) -> DataFrame:
    """Each month's daily values summed up by the month from which they are known: series_id, month,
    known, total, days. `daily` has series_id, date, value and fetched_at, the time from which the
    value is known.
    """
    begun = F.date_trunc("month", "fetched_at").cast("timestamp_ntz")
    known = F.add_months(begun.cast("date"), F.when(F.col("fetched_at") > begun, 1).otherwise(0))
    month = F.trunc("date", "month")
    return daily.groupBy("series_id", month.alias("month"), F.greatest(known, F.add_months(month, 1)).alias("known")).agg(
        F.sum("value").alias("total"), F.count("value").alias("days"))


def known_monthly(sums: DataFrame, last: str) -> DataFrame:
    """Monthly means of each series as they were known when each month began: series_id,
    replay, month, avg, mom. `sums` is as from `known_sums`; `last` is the last month to replay.

    Every replay adds up a few sums instead of merging daily records anew. Only months before
    `replay` and values fetched by its first moment count.
    """
    parts = sums.where(F.col("known") <= F.lit(last).cast("date")).groupBy("series_id", "month").agg(
        F.min("known").alias("first"), F.collect_list(F.struct("known", "total", "days")).alias("parts"))
    replays = F.sequence("first", F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    add = lambda field: F.aggregate(
        F.filter("parts", lambda p: p["known"] <= F.col("replay")), F.lit(0.0), lambda a, p: a + p[field])
    means = parts.select("series_id", "month", "parts", F.explode(replays).alias("replay")).select(
        "series_id", "replay", "month", (add("total") / add("days")).alias("avg"))
    w = Window.partitionBy("series_id", "replay").orderBy("month")
    return means.withColumn("mom", pct_change(F.col("avg"), F.lag("avg").over(w)))


def nowcast_backtest(
    pairs: DataFrame, target_rates: DataFrame, known: DataFrame, last: str, lags: Sequence[int] = (1, 3, 6, 12)
) -> DataFrame:
    """Every month's nowcast from what was known of the driver when it began, with the change
    later observed: target_id, driver_id, month, n, predicted, actual, error.

    known: driver changes as from `known_monthly`. The regression of each replay is fitted on the
    months before it. Months without a unique fit or without all lagged changes give no row.
    """
    keys = (*PAIR_KEYS, "replay")
    first = known.groupBy(F.col("series_id").alias("driver_id")).agg(F.min("replay").alias("first"))
    target = target_rates.select(F.col("series_id").alias("target_id"), "month", "mom")
    spine = salted_join(pairs.join(first, "driver_id"), target, ["target_id"], ["driver_id"])
    rows = spine.where(F.col("month") <= F.lit(last).cast("date")).select(
        *PAIR_KEYS, "month", "mom",
        F.explode(F.sequence(F.greatest("month", "first"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("replay"))
    changes = known.select(F.col("series_id").alias("driver_id"), "replay", "month", F.col("mom").alias("driver_mom"))
    lagged = add_lags(rows.join(changes, ["driver_id", "replay", "month"], "left"), keys, "driver_mom", lags)
    xs = [f"driver_mom_lag{n}" for n in lags]
    fit = lag_regression(lagged.where("month < replay"), xs=xs, keys=keys)
    predicted = F.col("intercept")
    for x, coef in zip(xs, COEF_NAMES):
        predicted = predicted + F.col(coef) * F.col(x)
    # Rows end with the month of their replay. An equality would say so as well, but Spark would
    # derive further filters from it, and then no longer share one shuffle with the regression.
    return lagged.where("month >= replay").join(fit, list(keys)).select(
        *PAIR_KEYS, "month", "n", predicted.alias("predicted"), F.col("mom").alias("actual"),
        (predicted - F.col("mom")).alias("error")).where(F.col("predicted").isNotNull())


def pair_correlation(monthly: DataFrame, groups: DataFrame, min_months: int = 24, block: int = 64) -> DataFrame:
    """Correlation of MoM for every two series sharing a group (target), over the
    calendar months both cover, for pairs with at least `min_months` such months.

    monthly: series_id, month, mom (non-NULL), one row per series and month. groups: series_id,
    target_id. Each series becomes one row with an array of its changes, and the series of a target
    are dealt into blocks of about `block`. One task compares two blocks with each other, so a target
    that holds most series spreads over many tasks. All months of a pair meet in that task: what is
    shuffled is a row for each series and block, then one for each pair, but none for each month.
    """
    month = F.year("month") * 12 + F.month("month")
    series = monthly.groupBy("series_id").agg(
        F.map_from_entries(F.collect_list(F.struct(month.alias("month"), "mom"))).alias("by_month"),
        F.min(month).alias("start"), F.max(month).alias("end"),
    ).select("series_id", "start", F.transform(
        F.sequence("start", "end"), lambda m: F.try_element_at("by_month", m)).alias("changes"))
    blocks = groups.groupBy("target_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = groups.join(blocks, "target_id").withColumn("block", F.pmod(F.xxhash64("series_id"), "blocks").cast("int"))
    copies = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "series_id", "target_id", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    meeting = ["target_id", "first", "second"]

    def side(which: str, name: str) -> DataFrame:
        own = copies.where(F.col("block") == F.col(which)).join(series, "series_id")
        return own.select(*meeting, *[F.col(c).alias(f"{name}_{c}") for c in ("series_id", "start", "changes")])

    pairs = side("first", "a").join(side("second", "b"), meeting).where(
        (F.col("first") != F.col("second")) | (F.col("a_series_id") < F.col("b_series_id")))
    months = pairs.select(
        "target_id", F.least("a_series_id", "b_series_id").alias("driver_a"), F.greatest("a_series_id", "b_series_id").alias("driver_b"),
        "b_changes", (F.col("a_start") - F.col("b_start")).alias("shift"), F.posexplode("a_changes").alias("pos", "x"))
    both = months.withColumn("y", F.get("b_changes", F.col("pos") + F.col("shift"))).where("x is not null and y is not null")
    return both.groupBy("target_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("n"), pearson(F.col("x"), F.col("y")).alias("corr")).where(F.col("n") >= min_months)


def relationship_break(mart: DataFrame, min_rows: int = 24, margin: float = 1e-9) -> DataFrame:
    """The month that best splits each pair's rows into two with a line each: target_id, driver_id,
    n, break_month, slope_before, slope_after, gain.

    Both parts have at least `min_rows` rows with both changes. The split with the smallest squared
    error wins; those within `margin` of the one line's error tie, and the earliest wins. `gain` is
    the share of the one line's error that the split removes. A pair has at most one row a month, so
    its window is small.
    """
    rows = mart.where(F.col("mom").isNotNull() & F.col("driver_mom").isNotNull())
    whole = Window.partitionBy(*PAIR_KEYS)
    by_month = whole.orderBy("month")
    parts = {
        "all": by_month.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
        "before": by_month.rowsBetween(Window.unboundedPreceding, -1),
        "after": by_month.rowsBetween(0, Window.unboundedFollowing),
    }
    moments = rows.select(*PAIR_KEYS, "month", *[
        F.struct(
            F.count(F.lit(1)).over(w).alias("n"), F.var_pop("mom").over(w).alias("yy"),
            F.var_pop("driver_mom").over(w).alias("xx"), F.covar_pop("driver_mom", "mom").over(w).alias("xy")).alias(name)
        for name, w in parts.items()])
    slope = lambda part: F.try_divide(F.col(f"{part}.xy"), F.col(f"{part}.xx"))
    error = lambda part: F.col(f"{part}.n") * F.greatest(
        F.lit(0.0), F.col(f"{part}.yy") - F.coalesce(slope(part) * F.col(f"{part}.xy"), F.lit(0.0)))
    splits = moments.where((F.col("before.n") >= min_rows) & (F.col("after.n") >= min_rows)).select(
        *PAIR_KEYS, "month", F.col("all.n").alias("n"), error("all").alias("line"),
        (error("before") + error("after")).alias("split"),
        slope("before").alias("slope_before"), slope("after").alias("slope_after"))
    tied = splits.withColumn("least", F.min("split").over(whole)).where(F.col("split") <= F.col("least") + margin * F.col("line"))
    chosen = tied.groupBy(*PAIR_KEYS).agg(F.min_by(
        F.struct("n", "month", "slope_before", "slope_after", "split", "line"), "month").alias("s"))
    return chosen.select(
        *PAIR_KEYS, "s.n", F.col("s.month").alias("break_month"), "s.slope_before", "s.slope_after",
        (1 - F.try_divide(F.col("s.split"), F.col("s.line"))).alias("gain"))
