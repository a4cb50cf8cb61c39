"""Fetching runs on executors with an injected transport; retries and give-ups are
recorded per request."""

from __future__ import annotations

from seriesmart.plans import fetching
from seriesmart.sources.requests import fetch_payloads


def flaky_transport():
    seen: dict[str, int] = {}

    def fetch(url: str) -> str:
        seen[url] = seen.get(url, 0) + 1
        if "down" in url:
            raise OSError("service unavailable")
        if "flaky" in url and seen[url] == 1:
            raise TimeoutError("timed out")
        return '[{"data":"02/01/2020","valor":"1.5"}]'

    return fetch


def test_fetch_retries_then_gives_up(spark):
    reqs = spark.createDataFrame(
        [(1, 10, "records", "mem://ok"), (2, 10, "records", "mem://flaky"), (3, 11, "records", "mem://down")],
        "request_id bigint, series_id bigint, shape string, url string",
    )
    got = {r.request_id: r for r in fetch_payloads(reqs, flaky_transport(), backoff_s=0.0, partitions=2).collect()}
    assert got[1].status == "ok" and got[1].attempt == 1 and got[1].body.startswith("[")
    assert got[2].status == "ok" and got[2].attempt == 2
    assert got[3].status == "error" and got[3].attempt == 3 and got[3].body is None
    assert "unavailable" in got[3].error


def test_restart_pending_is_a_subset_of_the_plan(spark, small_dir):
    plan = fetching.request_plan(spark, small_dir)
    pending = fetching.restart_pending(spark, small_dir)
    assert pending.subtract(plan).count() == 0
    assert pending.count() <= plan.count()


def test_request_urls_render_each_window(spark, small_dir):
    from seriesmart.sources.requests import request_urls

    plan = fetching.request_plan(spark, small_dir)
    reqs = request_urls(plan, "https://stats.example/series/{series_id}/data?from={start}&to={end}")
    assert reqs.select("request_id").distinct().count() == plan.count()
    expected = {
        f"https://stats.example/series/{r.series_id}/data?from={r.start_param}&to={r.end_param}"
        for r in plan.collect()
    }
    assert {r.url for r in reqs.collect()} == expected
