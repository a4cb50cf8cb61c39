-- Daily fetch health per payload shape with nearest-rank latency percentiles.
WITH log AS (SELECT DISTINCT * FROM fetch_log), j AS (
  SELECT c.shape, CAST(l.requested_at AS DATE) AS day, l.* EXCLUDE (series_id)
  FROM log l LEFT JOIN series_catalog c ON c.series_id = l.series_id
), lat AS (
  SELECT shape, day, duration_ms,
         row_number() OVER (PARTITION BY shape, day ORDER BY duration_ms) AS rk,
         count(*) OVER (PARTITION BY shape, day) AS n
  FROM j WHERE duration_ms IS NOT NULL
), pct AS (
  SELECT shape, day,
         min(duration_ms) FILTER (WHERE rk >= ceil(0.5 * n)) AS p50_ms,
         min(duration_ms) FILTER (WHERE rk >= ceil(0.95 * n)) AS p95_ms
  FROM lat GROUP BY ALL
)
SELECT j.shape, j.day, count(*) AS attempts,
       count(*) FILTER (WHERE status <> 'ok') AS failed,
       count(*) FILTER (WHERE status = 'timeout') AS timeouts,
       count(DISTINCT request_id) AS requests,
       any_value(pct.p50_ms) AS p50_ms, any_value(pct.p95_ms) AS p95_ms
FROM j LEFT JOIN pct ON pct.shape IS NOT DISTINCT FROM j.shape AND pct.day = j.day
GROUP BY j.shape, j.day
