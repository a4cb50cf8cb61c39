-- Daily requests where the fetch log and the landed records disagree.
WITH obs AS (
  SELECT request_id, min(series_id) AS series_id, count(DISTINCT pos) AS records FROM daily_obs GROUP BY request_id
), log AS (
  SELECT request_id, min(series_id) AS series_id, bool_or(status = 'ok') AS has_ok,
         bool_or(window_start IS NOT NULL) AS is_daily
  FROM fetch_log GROUP BY request_id
), ids AS (
  SELECT request_id FROM obs UNION SELECT request_id FROM log WHERE is_daily
), r AS (
  SELECT i.request_id, coalesce(o.series_id, l.series_id) AS series_id,
    CASE WHEN coalesce(l.has_ok, false) AND o.request_id IS NULL
              AND i.request_id NOT IN (SELECT request_id FROM payloads) THEN 'ok_without_records'
         WHEN o.request_id IS NOT NULL AND NOT coalesce(l.has_ok, false) THEN 'records_without_ok' END AS issue,
    coalesce(o.records, 0) AS records
  FROM ids i LEFT JOIN obs o USING (request_id) LEFT JOIN log l USING (request_id)
)
SELECT request_id, series_id, issue, records FROM r WHERE issue IS NOT NULL
