-- One clean daily table from landed records and record-array bodies; earliest fetch wins.
WITH parsed AS (
  SELECT series_id, request_id, pos, fetched_at,
         CASE WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END AS date,
         CASE WHEN regexp_full_match(regexp_replace(valor, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(valor, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
  FROM daily_obs
), p AS (
  SELECT series_id, request_id, fetched_at,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS elems
  FROM payloads WHERE shape = 'records'
), e AS (
  SELECT series_id, request_id, fetched_at, unnest(range(len(elems))) AS pos, unnest(elems) AS el FROM p
  WHERE elems IS NOT NULL AND len(list_filter(elems, lambda x: json_type(x) NOT IN ('OBJECT', 'NULL'))) = 0
), b AS (
  SELECT series_id, request_id, CAST(pos AS INTEGER) AS pos, fetched_at,
         CASE WHEN regexp_full_match(json_extract_string(el, '$.data'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(json_extract_string(el, '$.data'), '%d/%m/%Y') AS DATE) END AS date,
         CASE WHEN regexp_full_match(regexp_replace(json_extract_string(el, '$.valor'), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(json_extract_string(el, '$.valor'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
  FROM e
), c AS (
  SELECT series_id, date, value, fetched_at, request_id, pos, 0 AS src, 'records' AS source FROM parsed
  WHERE date IS NOT NULL AND value IS NOT NULL
  UNION ALL
  SELECT series_id, date, value, fetched_at, request_id, pos, 1, 'payload' FROM b
  WHERE date IS NOT NULL AND value IS NOT NULL
)
SELECT series_id, date, value, source FROM c
QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY fetched_at, request_id, pos, src) = 1
