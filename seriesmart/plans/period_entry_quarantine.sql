-- Entries of counted period maps that decoders skip or NULL, with the reason.
WITH p AS (
  SELECT payload_id, series_id,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
              THEN json_extract(body, '$[0].resultados[0].series[0].serie') END AS serie
  FROM payloads WHERE shape = 'period_map'
), e AS (
  SELECT payload_id, series_id, serie, unnest(json_keys(serie)) AS period
  FROM p WHERE json_type(serie) = 'OBJECT'
), t AS (
  SELECT payload_id, series_id, period, json_extract_string(serie, '$."' || period || '"') AS value FROM e
), r AS (
  SELECT *, CASE
    WHEN NOT regexp_full_match(period, '[0-9]{4}(0[1-9]|1[0-2])') THEN 'bad_period'
    WHEN NOT coalesce(regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?'), false)
      THEN 'bad_value' END AS reason
  FROM t
)
SELECT payload_id, series_id, period, value, reason FROM r WHERE reason IS NOT NULL
