-- Yearly country rows of every envelope page (element 1), years 2000 to 2025.
WITH p AS (
  SELECT payload_id,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' AND json_type(json_extract(body, '$[1]')) = 'ARRAY'
              THEN json_extract(body, '$[1][*]') END AS recs
  FROM payloads WHERE shape = 'envelope'
), e AS (
  SELECT payload_id, unnest(range(len(recs))) AS pos, unnest(recs) AS rec FROM p
), f AS (
  SELECT payload_id, CAST(pos AS INTEGER) AS pos,
         json_extract_string(rec, '$.indicator.id') AS indicator_id,
         json_extract_string(rec, '$.country.id') AS country_id,
         json_extract_string(rec, '$.country.value') AS country,
         regexp_replace(json_extract_string(rec, '$.date'), '^\s+|\s+$', '', 'g') AS d,
         regexp_replace(json_extract_string(rec, '$.value'), '^\s+|\s+$', '', 'g') AS v
  FROM e
), t AS (
  SELECT *, CASE WHEN regexp_full_match(d, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(d AS DOUBLE) = floor(TRY_CAST(d AS DOUBLE))
                 THEN CAST(CAST(d AS DOUBLE) AS INTEGER) END AS year
  FROM f
)
SELECT payload_id, pos, indicator_id, country_id, country, year,
       CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(v AS DOUBLE) END AS value
FROM t WHERE year BETWEEN 2000 AND 2025
