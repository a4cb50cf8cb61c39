-- Monthly means with changes against the calendar month before and 12 months before.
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
  SELECT series_id, CAST(date_trunc('month', date) AS DATE) AS month,
         year(date) * 12 + month(date) AS idx, avg(value) AS avg
  FROM clean GROUP BY ALL
)
SELECT m.series_id, m.month, m.avg,
       m.avg / nullif(p1.avg, 0) - 1 AS mom,
       m.avg / nullif(p12.avg, 0) - 1 AS yoy
FROM monthly m
LEFT JOIN monthly p1 ON p1.series_id = m.series_id AND p1.idx = m.idx - 1
LEFT JOIN monthly p12 ON p12.series_id = m.series_id AND p12.idx = m.idx - 12
