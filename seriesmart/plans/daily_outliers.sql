-- Clean daily values more than 20% away from the median of up to five neighbours on each side.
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
), near AS (
  SELECT *, median(value) OVER (PARTITION BY series_id ORDER BY date
                                ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW) AS neighbour_median
  FROM clean
), judged AS (
  SELECT *, coalesce(abs(value - neighbour_median) > 0.2 * abs(neighbour_median), false) AS far FROM near
), months AS (
  SELECT *, avg(value) OVER m AS month_avg, avg(CASE WHEN NOT far THEN value END) OVER m AS month_avg_without
  FROM judged WINDOW m AS (PARTITION BY series_id, date_trunc('month', date))
)
SELECT series_id, date, value, neighbour_median, month_avg, month_avg_without FROM months WHERE far
