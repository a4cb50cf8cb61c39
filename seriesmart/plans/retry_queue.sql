-- Requests with no 'ok' attempt: last attempt's status and whether to retry or give up.
WITH log AS (SELECT DISTINCT * FROM fetch_log), g AS (
  SELECT request_id, min(series_id) AS series_id, count(DISTINCT attempt) AS attempts,
         bool_or(status = 'ok') AS any_ok
  FROM log GROUP BY request_id
), last AS (
  SELECT request_id, status, http_status, requested_at FROM log
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, requested_at DESC) = 1
)
SELECT g.request_id, g.series_id, CAST(g.attempts AS INTEGER) AS attempts,
       l.status AS last_status, l.http_status AS last_http_status, l.requested_at AS last_requested_at,
       CASE WHEN g.attempts < 3 THEN 'retry' ELSE 'give_up' END AS action,
       CASE WHEN g.attempts < 3 THEN l.requested_at + to_microseconds(CAST(g.attempts * 1500000 AS BIGINT)) END AS retry_after
FROM g JOIN last l USING (request_id)
WHERE NOT g.any_ok
