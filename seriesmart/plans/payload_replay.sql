-- Requests sent again to a service that fails and answers as recorded, three attempts each.
WITH lines AS (
  SELECT request_id, series_id, window_start, window_end FROM fetch_log
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt_id) = 1
), failing AS (
  SELECT request_id, attempt FROM fetch_log GROUP BY ALL HAVING NOT bool_or(status = 'ok')
), requests AS (
  SELECT request_id, true AS landed FROM payloads GROUP BY ALL
  UNION ALL
  SELECT request_id, false FROM fetch_log WHERE request_id NOT IN (SELECT request_id FROM payloads)
  GROUP BY request_id HAVING NOT bool_or(status = 'ok')
), tries AS (
  SELECT r.request_id, min(n) FILTER (WHERE r.landed AND f.attempt IS NULL) AS answered
  FROM requests r CROSS JOIN range(1, 4) t(n) LEFT JOIN failing f ON f.request_id = r.request_id AND f.attempt = n
  GROUP BY ALL
), bodies AS (
  SELECT * FROM payloads QUALIFY row_number() OVER (PARTITION BY request_id, body ORDER BY fetched_at, payload_id) = 1
)
SELECT b.payload_id, t.request_id, coalesce(b.series_id, l.series_id) AS series_id, b.shape, b.fetched_at, b.content_type,
       b.body, l.window_start, l.window_end, CAST(coalesce(t.answered, 3) AS INTEGER) AS attempts
FROM tries t LEFT JOIN bodies b ON b.request_id = t.request_id AND t.answered IS NOT NULL
LEFT JOIN lines l ON l.request_id = t.request_id
