-- Typed daily rows of record-array bodies; undated records dropped, junk values NULL.
WITH p AS (
  SELECT payload_id, series_id,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS elems
  FROM payloads WHERE shape = 'records'
), okp AS (
  SELECT * FROM p WHERE elems IS NOT NULL
    AND len(list_filter(elems, lambda x: json_type(x) NOT IN ('OBJECT', 'NULL'))) = 0
), e AS (
  SELECT payload_id, series_id, unnest(range(len(elems))) AS pos, unnest(elems) AS el FROM okp
), f AS (
  SELECT payload_id, series_id, CAST(pos AS INTEGER) AS pos,
         json_extract_string(el, '$.data') AS data, json_extract_string(el, '$.valor') AS valor
  FROM e
), t AS (
  SELECT payload_id, series_id, pos,
         CASE WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END AS date,
         CASE WHEN regexp_full_match(regexp_replace(valor, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(valor, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
  FROM f
)
SELECT payload_id, series_id, pos, date, value FROM t WHERE date IS NOT NULL
