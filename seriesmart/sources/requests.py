"""Request planning and fetching: from a series catalogue to a payload table.

Planning is pure column work (`sequence` + `posexplode`). Fetching runs on the
executors with `mapInPandas` over a request table, so the number of concurrent remote
calls is the number of request partitions, set by the caller; the fetch function is
injected, which keeps the transport replaceable (HTTP, files, or a test double).
"""

from __future__ import annotations

import re
import time
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.functions.parse import year_end, year_start

PARAM_FORMAT = "dd/MM/yyyy"
#: Default addresses of the services for monthly series and yearly panels.
MONTHLY_BASE = "https://monthly.example/series"
PANEL_BASE = "https://panels.example/indicators"


def request_windows(
    catalog: DataFrame, current_year: int = 2025, span_years: int = 10, shape: str = "records"
) -> DataFrame:
    """Split each series' inclusive year range into windows of at most `span_years` years.

    Windows are anchored at start_year; an open range ends at `current_year`. Rows with
    no start or a reversed range give no windows (they are filtered before `sequence`,
    which would fail on them). Columns: series_id, window_no, window_start, window_end,
    start_param, end_param (dd/MM/yyyy).
    """
    last_year = F.coalesce(F.col("end_year"), F.lit(current_year))
    ranges = catalog.where(F.col("shape") == shape).select(
        "series_id", F.col("start_year").alias("first_year"), last_year.alias("last_year")
    ).where(F.col("first_year").isNotNull() & (F.col("first_year") <= F.col("last_year")))
    windows = ranges.select(
        "series_id", "last_year",
        F.posexplode(F.sequence("first_year", "last_year", F.lit(span_years))).alias("window_no", "y0"),
    )
    y1 = F.least(F.col("y0") + (span_years - 1), F.col("last_year"))
    return windows.select(
        "series_id",
        F.col("window_no").cast("int"),
        year_start(F.col("y0")).alias("window_start"),
        year_end(y1).alias("window_end"),
    ).select(
        "*",
        F.date_format("window_start", PARAM_FORMAT).alias("start_param"),
        F.date_format("window_end", PARAM_FORMAT).alias("end_param"),
    )


#: The columns of landed payloads, then how the fetch went.
PAYLOAD_SCHEMA = (
    "payload_id bigint, request_id bigint, series_id bigint, shape string, fetched_at timestamp_ntz, "
    "content_type string, body string, attempt int, status string, duration_ms bigint, error string"
)


def with_retries(
    send: Callable[[int], object], attempts: int = 3, backoff_s: float = 1.5, wait: Callable[[float], None] = time.sleep
) -> tuple[object, int, str | None]:
    """What `send(attempt)` returns, the number of tries and the last error, None on success. Any
    error is retried, after `backoff_s` times the attempt's number."""
    error = None
    for n in range(1, attempts + 1):
        try:
            return send(n), n, None
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            if n < attempts:
                wait(backoff_s * n)
    return None, attempts, error


def url_fetcher(timeout_s: float = 30.0) -> Callable[[str], str]:
    """A transport for http(s):// and file:// URLs using the standard library."""

    def fetch(url: str) -> str:
        with urllib.request.urlopen(url, timeout=timeout_s) as resp:
            return resp.read().decode("utf-8")

    return fetch


def request_urls(windows: DataFrame, url_template: str) -> DataFrame:
    """Add the `url` of each planned window from a template with `{series_id}`,
    `{start}` and `{end}` placeholders (the dd/MM/yyyy window parameters), and a stable
    `request_id` per (series, window)."""
    parts = re.split(r"(\{series_id\}|\{start\}|\{end\})", url_template)
    fields = {"{series_id}": F.col("series_id").cast("string"), "{start}": F.col("start_param"),
              "{end}": F.col("end_param")}
    url = F.concat(*[fields.get(p, F.lit(p)) for p in parts if p])
    return windows.select(
        F.xxhash64("series_id", "window_no").alias("request_id"), "series_id",
        F.lit("records").alias("shape"), url.alias("url"),
    )


def request_address(base: str, **params: Column) -> Column:
    """`base` with percent-encoded query parameters; those that are NULL are left out."""
    pairs = [F.concat(F.lit(f"{name}="), F.url_encode(value.cast("string"))) for name, value in params.items()]
    return F.concat(F.lit(f"{base}?"), F.concat_ws("&", *pairs))


def panel_requests(
    catalog: DataFrame, countries: DataFrame, monthly_base: str = MONTHLY_BASE, panel_base: str = PANEL_BASE,
    per_page: int = 20000,
) -> DataFrame:
    """One request for each monthly and each yearly panel series, with its parameters and `url`.

    These series need no date windows: monthly ones come whole, and panels for every country at
    once, page by page. `countries` is a reference table of bounded size.
    """
    ids = countries.agg(F.array_join(F.array_sort(F.collect_set("country_id")), ";")).first()[0]
    monthly, only = F.col("shape") == "period_map", lambda where, value: F.when(where, F.lit(value))
    rows = catalog.where(F.col("shape").isin("period_map", "envelope")).select(
        "series_id", "shape", only(monthly, "all").alias("periods"), only(monthly, "N1[all]").alias("localities"),
        only(~monthly, ids).alias("countries"), F.when(~monthly, F.col("code")).alias("indicator"),
        only(~monthly, "json").alias("format"), only(~monthly, per_page).cast("int").alias("per_page"))
    sent = {c: F.col(c) for c in ("periods", "localities", "countries", "indicator", "format", "per_page")}
    url = F.when(monthly, request_address(monthly_base, series_id=F.col("series_id"), **sent)).otherwise(
        request_address(panel_base, **sent))
    return rows.withColumn("url", url)


def fetch_payloads(
    requests: DataFrame,
    fetch: Callable[[str], str],
    attempts: int = 3,
    backoff_s: float = 1.5,
    partitions: int | None = None,
) -> DataFrame:
    """Fetch one body per request row (columns request_id, series_id, shape, url).

    Each request gets up to `attempts` tries with linear backoff (backoff_s x attempt
    number). Rows have the columns of landed payloads, so the decoders read them as they are,
    and record the final status ('ok' or 'error') and the attempt count; a failed request has
    no payload id and no body. `partitions` caps concurrent fetches.

    Fetching has side effects, so a recomputed partition (after a lost executor, or a
    second action) would fetch again; store the result once with `land_payloads` and
    decode from the stored table.
    """
    src = requests.select("request_id", "series_id", "shape", "url")
    if partitions:
        src = src.repartition(partitions)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                started = time.time()
                body, tries, error = with_retries(lambda _: fetch(rec.url), attempts, backoff_s)
                ok = error is None
                rows.append({
                    "payload_id": uuid.uuid4().int >> 65 if ok else None,
                    "request_id": rec.request_id, "series_id": rec.series_id, "shape": rec.shape,
                    "fetched_at": pd.Timestamp.now().floor("us"), "content_type": "application/json" if ok else None,
                    "body": body, "attempt": tries, "status": "ok" if ok else "error",
                    "duration_ms": int((time.time() - started) * 1000), "error": error,
                })
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in PAYLOAD_SCHEMA.split(", ")])
            # A missing id must not turn the others into floats, which would round them.
            yield out.astype({"payload_id": "Int64"}) if rows else out

    return src.mapInPandas(run, PAYLOAD_SCHEMA)


def replay_payloads(
    log: DataFrame, payloads: DataFrame, attempts: int = 3, backoff_s: float = 1.5,
    wait: Callable[[float], None] = lambda seconds: None,
) -> DataFrame:
    """Send every request with a landed body, or without a successful attempt, to a recorded service.

    The service fails where the fetch log says that an attempt failed, and where no body landed;
    else it answers with each distinct body that landed. Returns the columns of landed payloads with
    the request's window and the number of tries; a request that fails gives one row without a body.
    Only the outcomes pass through Python; bodies are joined to them.
    """
    tried = F.when(F.col("attempt") <= attempts, F.col("attempt"))
    ok = F.col("status") == "ok"
    logged = log.groupBy("request_id").agg(
        F.array_except(F.collect_set(tried), F.collect_set(F.when(ok, tried))).alias("failing"),
        F.max(ok).alias("succeeded"),
        F.min_by(F.struct("series_id", "window_start", "window_end"), "attempt_id").alias("line"))
    landed = payloads.select("request_id").distinct().withColumn("landed", F.lit(True))
    requests = logged.join(landed, "request_id", "full").where(F.col("landed").isNotNull() | ~F.col("succeeded")).select(
        "request_id", F.coalesce("failing", F.array().cast("array<int>")).alias("failing"),
        F.coalesce("landed", F.lit(False)).alias("landed"),
        F.col("line.series_id").alias("logged_series"), "line.window_start", "line.window_end")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            outcomes = []
            for failing, landed in zip(pdf["failing"], pdf["landed"]):
                def send(attempt: int) -> bool:
                    if not landed or attempt in failing:
                        raise ConnectionError("recorded failure")
                    return True

                outcomes.append(with_retries(send, attempts, backoff_s, wait))
            yield pdf.drop(columns=["failing", "landed"]).assign(
                attempts=[tries for _, tries, _ in outcomes], answered=[error is None for *_, error in outcomes])

    sent = requests.mapInPandas(
        run, "request_id bigint, logged_series bigint, window_start date, window_end date, attempts int, answered boolean")
    fields = ("payload_id", "series_id", "shape", "fetched_at", "content_type")
    bodies = payloads.groupBy("request_id", "body").agg(
        F.min_by(F.struct(*fields), F.struct("fetched_at", "payload_id")).alias("p")
    ).select("request_id", "body", "p.*", F.lit(True).alias("answered"))
    return sent.join(bodies, ["request_id", "answered"], "left").select(
        "payload_id", "request_id", F.coalesce("series_id", "logged_series").alias("series_id"), "shape", "fetched_at",
        "content_type", "body", "window_start", "window_end", "attempts")


def land_payloads(fetched: DataFrame, path: str) -> DataFrame:
    """Write fetched payloads once (append, so earlier landings are kept) and return a
    scan of the landed folder."""
    fetched.write.mode("append").parquet(path)
    return fetched.sparkSession.read.schema(PAYLOAD_SCHEMA).parquet(path)
