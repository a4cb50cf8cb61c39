-- Snapshot rows of low and middle income countries, 2000 to 2025, with names and regions.
WITH t AS (
  SELECT request_id, page, pos, indicator_id, country_id, fetched_at,
         regexp_replace(date, '^\s+|\s+$', '', 'g') AS d,
         regexp_replace(value, '^\s+|\s+$', '', 'g') AS v
  FROM panel_obs
), landed AS (
  SELECT indicator_id, upper(regexp_replace(country_id, '^\s+|\s+$', '', 'g')) AS country_id,
         CAST(TRY_CAST(d AS DOUBLE) AS BIGINT) AS year,
         CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(v AS DOUBLE) END AS value,
         fetched_at, 1 AS is_landed, request_id AS id, page, pos
  FROM t
  WHERE country_id IS NOT NULL AND regexp_full_match(d, '[+-]?[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(d AS DOUBLE) = floor(TRY_CAST(d AS DOUBLE))
), p AS (
  SELECT payload_id, fetched_at,
         CAST(TRY_CAST(json_extract_string(body, '$[0].page') AS DOUBLE) AS INTEGER) AS page,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' AND json_type(json_extract(body, '$[1]')) = 'ARRAY'
              THEN json_extract(body, '$[1][*]') END AS recs
  FROM payloads WHERE shape = 'envelope'
), e AS (
  SELECT payload_id, fetched_at, page, unnest(range(len(recs))) AS pos, unnest(recs) AS rec FROM p
), f AS (
  SELECT payload_id, fetched_at, page, CAST(pos AS INTEGER) AS pos,
         json_extract_string(rec, '$.indicator.id') AS indicator_id,
         json_extract_string(rec, '$.country.id') AS country_id,
         regexp_replace(json_extract_string(rec, '$.date'), '^\s+|\s+$', '', 'g') AS d,
         regexp_replace(json_extract_string(rec, '$.value'), '^\s+|\s+$', '', 'g') AS v
  FROM e
), decoded AS (
  SELECT indicator_id, upper(regexp_replace(country_id, '^\s+|\s+$', '', 'g')) AS country_id,
         CAST(TRY_CAST(d AS DOUBLE) AS BIGINT) AS year,
         CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(v AS DOUBLE) END AS value,
         fetched_at, 0 AS is_landed, payload_id AS id, page, pos
  FROM f
  WHERE regexp_full_match(d, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(d AS DOUBLE) = floor(TRY_CAST(d AS DOUBLE))
    AND TRY_CAST(d AS DOUBLE) BETWEEN 2000 AND 2025
), snapshot AS (
  SELECT indicator_id, country_id, year, value, fetched_at FROM (SELECT * FROM landed UNION ALL SELECT * FROM decoded)
  QUALIFY row_number() OVER (PARTITION BY indicator_id, country_id, year
                             ORDER BY fetched_at DESC, is_landed DESC, id DESC, page DESC, pos DESC) = 1
)
SELECT s.indicator_id, s.country_id, c.name, c.region, s.year, s.value
FROM snapshot s JOIN countries c ON c.country_id = s.country_id
WHERE c.income_group IN ('low', 'lower middle', 'upper middle') AND s.year BETWEEN 2000 AND 2025
ORDER BY s.indicator_id, s.country_id, s.year
