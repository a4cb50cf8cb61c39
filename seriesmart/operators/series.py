"""Time-series operators keyed by series.

Every operator is a DataFrame -> DataFrame function that takes the series key columns
(`keys`) and column names as parameters, so one call handles one series or millions in
parallel. Windows are always partitioned by the keys and only ever run over monthly
rows (at most 12 per series and year), so a window partition stays small whatever the
raw volume; raw daily rows only meet hash aggregations, which combine map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.functions.parse import month_floor, parse_dmy, plain_decimal

EARLIEST_ORDER = ("fetched_at", "request_id", "pos")


def parse_daily_records(obs: DataFrame) -> DataFrame:
    """Landed daily records with `date` and `value` parsed; invalid ones become NULL."""
    return obs.select(
        "series_id", "request_id", "pos", "fetched_at",
        parse_dmy("data").alias("date"),
        plain_decimal("valor").alias("value"),
    )


def is_valid_record() -> Column:
    """True for a parsed daily record whose date and value both parsed."""
    return F.col("date").isNotNull() & F.col("value").isNotNull()


def valid_daily_records(obs: DataFrame) -> DataFrame:
    """Landed daily records whose date and value both parse; the rest can never win.

    Aggregations should prefer `only=is_valid_record()` (see `pick_winner`) or a
    conditional aggregate: Catalyst pushes this filter below the parsing projection, so
    the parsing expressions run twice (once in the filter, once in the projection).
    """
    return parse_daily_records(obs).where(is_valid_record())


def pick_winner(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    latest: bool = False,
    only: Column | None = None,
) -> DataFrame:
    """One row per `keys`: the `values` of the row that is first (or last) in `order`.

    Built on `min_by` / `max_by` over a struct ordering, an aggregate with a partial
    (map-side) step, so duplicates collapse before the shuffle and no key's rows are ever
    collected in one task. A NULL value of the winning row stays NULL.

    With `only`, rows where the condition is not true never win (their ordering is NULL,
    which `min_by` / `max_by` skip) and keys without such a row are left out. Unlike a
    filter before the aggregate, the condition is evaluated once, next to the aggregate,
    and is never pushed below a projection that computes its inputs.
    """
    pick = F.max_by if latest else F.min_by
    ordering = F.struct(*[F.col(o) for o in order])
    if only is not None:
        ordering = F.when(only, ordering)
    winner = pick(F.struct(*[F.col(v) for v in values]), ordering)
    out = df.groupBy(*keys).agg(winner.alias("_w"))
    if only is not None:
        out = out.where(F.col("_w").isNotNull())
    return out.select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])


def merge_earliest(
    valid: DataFrame,
    keys: Sequence[str] = ("series_id", "date"),
    order: Sequence[str] = EARLIEST_ORDER,
    values: Sequence[str] = ("value",),
) -> DataFrame:
    """Earliest landed valid record of each key wins; later revisions are ignored."""
    return pick_winner(valid, keys, order, values)


def merge_earliest_valid(
    obs: DataFrame, values: Sequence[str] = ("value",), within: Column | None = None, by_month: bool = False
) -> DataFrame:
    """Clean daily series from landed records: series_id, date and `values`.

    Equivalent to `merge_earliest(valid_daily_records(obs))`, but invalid records are
    kept out of the race by a NULL ordering instead of a filter, so the parsing
    expressions are evaluated once per record. `within` (a condition on the parsed
    `date`, such as a date range) restricts the output the same way.

    The output `date` is read from the winning record rather than from the grouping key:
    a later predicate on it (for example a NOT NULL that Catalyst infers from a join on
    the month) then stays above the merge instead of being pushed down to the raw scan,
    where it would parse every record's date a second time.

    With `by_month`, records are dealt out before they are merged, a series' month to one task, so
    monthly aggregates of the output shuffle few rows. Records without a date win nothing and are
    dealt out by position, as a series can have many.
    """
    only = is_valid_record() if within is None else is_valid_record() & within
    parsed, keys = parse_daily_records(obs), ["series_id", "date"]
    if by_month:
        part = F.coalesce(F.year("date") * 12 + F.month("date"), "pos")
        parsed, keys = parsed.withColumn("_part", part).repartition("series_id", "_part"), [*keys, "_part"]
    merged = pick_winner(parsed.withColumn("_date", F.col("date")), keys, EARLIEST_ORDER, ("_date", *values), only=only)
    return merged.select("series_id", F.col("_date").alias("date"), *values)


def monthly_mean(
    daily: DataFrame,
    keys: Sequence[str] = ("series_id",),
    time: str = "date",
    value: str = "value",
    out: str = "avg",
    count: str | None = None,
) -> DataFrame:
    """Unweighted mean per series and calendar month (`month` = first day).

    NULL values are skipped; a month with only NULLs has a NULL mean and a month with no
    rows has no row.
    """
    aggs = [F.avg(value).alias(out)]
    if count:
        aggs.append(F.count(value).alias(count))
    return daily.groupBy(*keys, month_floor(time).alias("month")).agg(*aggs)


def pct_change(value: Column, base: Column) -> Column:
    """`value / base - 1`; NULL when either side is NULL or the base is 0."""
    return F.try_divide(value, base) - F.lit(1.0)


def _series_window(keys: Sequence[str], time: str):
    return Window.partitionBy(*keys).orderBy(time)


def add_changes(
    df: DataFrame,
    keys: Sequence[str] = ("series_id",),
    value: str = "avg",
    time: str = "month",
    mom: str = "mom",
    yoy: str = "yoy",
    align: str = "rows",
    fill: str | None = None,
) -> DataFrame:
    """Add month-over-month and year-over-year change of `value`, as fractions.

    align="rows" counts rows: after a missing month the previous row is an older month.
    align="calendar" compares with the calendar month before and 12 months before, NULL
    when that month has no row. fill="forward" first replaces a NULL level by the latest
    earlier non-NULL level of the series (the level column itself is left unchanged).
    Both changes come from one window specification, so Spark plans one Window node.
    """
    w = _series_window(keys, time)
    v = F.col(value)
    if fill == "forward":
        v = F.last(F.col(value), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    elif fill is not None:
        raise ValueError(f"unknown fill: {fill}")
    if align == "rows":
        if fill:
            df = df.withColumn("_level", v)
            v = F.col("_level")
        prev1, prev12 = F.lag(v, 1).over(w), F.lag(v, 12).over(w)
        out = df.withColumn(mom, pct_change(v, prev1)).withColumn(yoy, pct_change(v, prev12))
        return out.drop("_level") if fill else out
    if align == "calendar":
        idx = F.year(time) * 12 + F.month(time)
        wr = Window.partitionBy(*keys).orderBy(idx)
        if fill:
            df = df.withColumn("_level", v)
            v = F.col("_level")
        prev1 = F.max(v).over(wr.rangeBetween(-1, -1))
        prev12 = F.max(v).over(wr.rangeBetween(-12, -12))
        out = df.withColumn(mom, pct_change(v, prev1)).withColumn(yoy, pct_change(v, prev12))
        return out.drop("_level") if fill else out
    raise ValueError(f"unknown align: {align}")


def add_lags(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    lags: Sequence[int] = (1, 3, 6, 12),
    time: str = "month",
) -> DataFrame:
    """Add `<column>_lag<n>`: the value n rows earlier in the series (NULL when absent).

    All lags share one window, so they are computed in a single Window node.
    """
    w = _series_window(keys, time)
    return df.select("*", *[F.lag(column, n).over(w).alias(f"{column}_lag{n}") for n in lags])


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation as an aggregate over complete pairs; NULL when either side is
    constant. Built from `covar_samp` and `stddev_samp` because the built-in `corr` raises
    on a zero variance when ANSI mode is on.
    """
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def add_rolling_corr(
    df: DataFrame,
    keys: Sequence[str],
    x: str,
    y: str,
    window: int = 24,
    out: str = "corr",
    time: str = "month",
) -> DataFrame:
    """Pearson correlation of x and y over the trailing `window` rows, current included.

    NULL unless all `window` rows of the frame hold both values, or when either series is
    constant over the frame.
    """
    frame = _series_window(keys, time).rowsBetween(-(window - 1), 0)
    complete = F.count(F.col(x) + F.col(y)).over(frame)
    corr = F.try_divide(
        F.covar_samp(x, y).over(frame),
        F.stddev_samp(x).over(frame) * F.stddev_samp(y).over(frame),
    )
    return df.withColumn(out, F.when(complete == window, corr))


def daily_to_monthly(
    daily: DataFrame,
    keys: Sequence[str] = ("series_id",),
    time: str = "date",
    value: str = "value",
    count: str | None = None,
) -> DataFrame:
    """Daily series to monthly means with row-counted MoM and YoY:
    keys..., month, avg, mom, yoy (and the day count when `count` is named)."""
    monthly = monthly_mean(daily, keys, time, value, "avg", count)
    return add_changes(monthly, keys, "avg")


def fill_month_gaps(monthly: DataFrame, keys: Sequence[str] = ("series_id",), time: str = "month") -> DataFrame:
    """Add a row for every calendar month missing between a series' first and last one, with all
    other columns NULL. Each row stands for itself and the gap that follows it."""
    following = F.add_months(F.lead(time).over(_series_window(keys, time)), -1)
    months = F.sequence(time, F.coalesce(following, F.col(time)), F.expr("INTERVAL 1 MONTH"))
    rows = monthly.withColumn("_months", months).select("*", F.posexplode("_months").alias("_step", "_month"))
    others = [c for c in monthly.columns if c not in (*keys, time)]
    return rows.select(*keys, F.col("_month").alias(time), *[F.when(F.col("_step") == 0, F.col(c)).alias(c) for c in others])


def month_gaps(
    monthly: DataFrame, keys: Sequence[str] = ("series_id",), time: str = "month"
) -> DataFrame:
    """Calendar months missing strictly between each series' first and last month.

    Each present month looks at the next present month (one window over monthly rows)
    and emits the months in between, so no calendar spine or anti-join is needed.
    """
    w = _series_window(keys, time)
    nxt = F.lead(time).over(w)
    gaps = monthly.select(*keys, F.col(time).alias("_m"), nxt.alias("_next")).where(
        F.col("_next") > F.add_months("_m", 1)
    )
    return gaps.select(
        *keys,
        F.explode(
            F.sequence(F.add_months("_m", 1), F.add_months("_next", -1), F.expr("INTERVAL 1 MONTH"))
        ).alias(time),
    )
