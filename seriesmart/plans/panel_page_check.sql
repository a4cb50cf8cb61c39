-- Per paged envelope request: declared versus landed pages and records.
WITH p AS (
  SELECT payload_id, request_id, series_id, fetched_at,
         json_extract(body, '$[0]') AS meta, json_array_length(json_extract(body, '$[1]')) AS n_records
  FROM payloads
  WHERE shape = 'envelope' AND json_valid(body) AND json_type(body) = 'ARRAY'
    AND json_type(json_extract(body, '$[0]')) = 'OBJECT' AND json_type(json_extract(body, '$[1]')) = 'ARRAY'
), pages AS (
  SELECT request_id, series_id, n_records,
         CAST(TRY_CAST(json_extract_string(meta, '$.page') AS DOUBLE) AS BIGINT) AS page,
         CAST(TRY_CAST(json_extract_string(meta, '$.pages') AS DOUBLE) AS BIGINT) AS pages,
         CAST(TRY_CAST(json_extract_string(meta, '$.total') AS DOUBLE) AS BIGINT) AS total
  FROM p
  QUALIFY row_number() OVER (PARTITION BY request_id, page ORDER BY fetched_at, payload_id) = 1
), g AS (
  SELECT request_id, min(series_id) AS series_id, max(pages) AS pages_declared, count(*) AS pages_landed,
         max(total) AS records_declared, CAST(sum(n_records) AS BIGINT) AS records_landed
  FROM pages GROUP BY request_id
)
SELECT *, coalesce(pages_landed = pages_declared AND records_landed = records_declared, false) AS complete FROM g
