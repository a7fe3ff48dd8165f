-- How often the held-out demand lies within the bounds.
-- uses: prediction_intervals, regular_series
SELECT
    model,
    horizon,
    count(*) AS n_items,
    avg((y BETWEEN lo80 - 1e-6 AND hi80 + 1e-6)::INT) AS coverage80,
    avg((y BETWEEN lo95 - 1e-6 AND hi95 + 1e-6)::INT) AS coverage95,
    count(*) FILTER (y < lo95 - 1e-6) AS n_below95,
    count(*) FILTER (y > hi95 + 1e-6) AS n_above95,
    avg(hi95 - lo95) AS mean_width95
FROM prediction_intervals JOIN regular_series USING (item_id, month_start)
GROUP BY ALL
