-- Correlation of MoM for every two drivers of the same target over months both cover (n >= 24).
WITH parsed AS (
  SELECT series_id, request_id, pos, fetched_at,
         CASE WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END AS date,
         CASE WHEN regexp_full_match(regexp_replace(valor, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(valor, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
  FROM daily_obs
), clean AS (
  SELECT series_id, date, value FROM parsed
  WHERE date IS NOT NULL AND value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY fetched_at, request_id, pos) = 1
), dm AS (
  SELECT series_id, month, avg / nullif(lag(avg, 1) OVER w, 0) - 1 AS mom
  FROM (SELECT series_id, CAST(date_trunc('month', date) AS DATE) AS month, avg(value) AS avg FROM clean GROUP BY ALL)
  WINDOW w AS (PARTITION BY series_id ORDER BY month)
), drivers AS (
  SELECT series_id, target_id FROM series_catalog
  WHERE target_id IS NOT NULL AND series_id IN (SELECT series_id FROM daily_obs)
), x AS (
  SELECT d.target_id, m.series_id, m.month, m.mom FROM dm m JOIN drivers d USING (series_id) WHERE m.mom IS NOT NULL
), g AS (
  SELECT a.target_id, a.series_id AS driver_a, b.series_id AS driver_b, count(*) AS n,
         covar_samp(a.mom, b.mom) / nullif(stddev_samp(a.mom) * stddev_samp(b.mom), 0) AS corr
  FROM x a JOIN x b ON a.target_id = b.target_id AND a.month = b.month AND a.series_id < b.series_id
  GROUP BY ALL
)
SELECT * FROM g WHERE n >= 24
