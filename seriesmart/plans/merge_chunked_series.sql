-- Clean daily series: earliest landed valid record of each (series_id, date) wins.
WITH parsed AS (
  SELECT series_id, request_id, pos, fetched_at,
         CASE WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END AS date,
         CASE WHEN regexp_full_match(regexp_replace(valor, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(valor, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
  FROM daily_obs
)
SELECT series_id, date, value
FROM parsed
WHERE date IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY fetched_at, request_id, pos) = 1
