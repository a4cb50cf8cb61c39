-- Calendar months with no clean daily value strictly inside each series' span.
WITH parsed AS (
  SELECT series_id, request_id, pos, fetched_at,
         CASE WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END AS date,
         CASE WHEN regexp_full_match(regexp_replace(valor, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(valor, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
  FROM daily_obs
), months AS (
  SELECT DISTINCT series_id, CAST(date_trunc('month', date) AS DATE) AS month
  FROM parsed WHERE date IS NOT NULL AND value IS NOT NULL
), span AS (
  SELECT series_id, min(month) AS lo, max(month) AS hi FROM months GROUP BY series_id
), cal AS (
  SELECT series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM span
)
SELECT c.series_id, c.month FROM cal c
ANTI JOIN months m ON m.series_id = c.series_id AND m.month = c.month
