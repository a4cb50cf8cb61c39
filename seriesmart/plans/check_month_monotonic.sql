-- Records breaking month order within their landed response, taken in pos order.
WITH recs AS (
  SELECT DISTINCT request_id, series_id, pos, data FROM daily_obs
), m AS (
  SELECT request_id, series_id, pos,
         CAST(date_trunc('month', CASE WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END) AS DATE) AS month
  FROM recs
), w AS (
  SELECT *, lag(month) OVER (PARTITION BY request_id ORDER BY pos) AS prev_month FROM m
)
SELECT request_id, series_id, pos, month, prev_month FROM w
WHERE month IS NULL OR (prev_month IS NOT NULL AND prev_month > month)
