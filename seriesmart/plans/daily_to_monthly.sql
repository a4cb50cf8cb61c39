-- Monthly means of the clean daily series with row-counted MoM and YoY (base 0 gives NULL).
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
), monthly AS (
  SELECT series_id, CAST(date_trunc('month', date) AS DATE) AS month, avg(value) AS avg
  FROM clean GROUP BY ALL
)
SELECT series_id, month, avg,
       avg / nullif(lag(avg, 1) OVER w, 0) - 1 AS mom,
       avg / nullif(lag(avg, 12) OVER w, 0) - 1 AS yoy
FROM monthly
WINDOW w AS (PARTITION BY series_id ORDER BY month)
