-- Ten-year request windows anchored at start_year for every daily series (open ranges end 2025).
WITH r AS (
  SELECT series_id, start_year AS y0, coalesce(end_year, 2025) AS y1
  FROM series_catalog WHERE shape = 'records' AND start_year IS NOT NULL AND start_year <= coalesce(end_year, 2025)
), w AS (
  SELECT series_id, y1, unnest(range(0, (y1 - y0) // 10 + 1)) AS k, y0 FROM r
), d AS (
  SELECT series_id, CAST(k AS INTEGER) AS window_no,
         make_date(y0 + 10 * k, 1, 1) AS window_start,
         make_date(least(y0 + 10 * k + 9, y1), 12, 31) AS window_end
  FROM w
)
SELECT series_id, window_no, window_start, window_end,
       strftime(window_start, '%d/%m/%Y') AS start_param, strftime(window_end, '%d/%m/%Y') AS end_param
FROM d
