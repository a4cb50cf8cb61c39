-- Latest clean observation per series, the one before it and the relative change.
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
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date DESC) AS rn FROM clean
)
SELECT l.series_id, l.date AS last_date, l.value AS last_value, p.date AS prev_date, p.value AS prev_value,
       l.value / nullif(p.value, 0) - 1 AS change
FROM ranked l LEFT JOIN ranked p ON p.series_id = l.series_id AND p.rn = 2
WHERE l.rn = 1
