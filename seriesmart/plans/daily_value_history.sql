-- Every value a daily observation had, with the period in which it was the known one.
WITH parsed AS (
  SELECT series_id, request_id, pos, fetched_at,
         CASE WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END AS date,
         CASE WHEN regexp_full_match(regexp_replace(valor, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(valor, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
  FROM daily_obs
), known AS (
  SELECT series_id, date, value, fetched_at FROM parsed
  WHERE date IS NOT NULL AND value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY series_id, date, fetched_at ORDER BY request_id DESC, pos DESC) = 1
), starts AS (
  SELECT * FROM known
  QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY series_id, date ORDER BY fetched_at)
)
SELECT series_id, date, value, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY series_id, date ORDER BY fetched_at) AS valid_to
FROM starts
