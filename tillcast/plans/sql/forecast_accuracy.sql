-- Eight accuracy measures per grid fit and split.
-- uses: model_residuals, align_actuals, series_differences
WITH errors AS (
    SELECT item_id, model, 'train' AS split, month_start, y, residual AS e FROM model_residuals
    UNION ALL
    SELECT item_id, model, 'test', month_start, actual, error FROM align_actuals
), lagged AS (
    SELECT
        *,
        avg(e) OVER fit AS mean_e,
        lag(e) OVER (fit ORDER BY month_start) AS last_e,
        lag(y) OVER (fit ORDER BY month_start) AS last_y
    FROM errors
    WINDOW fit AS (PARTITION BY item_id, model, split)
), scales AS (
    SELECT item_id, nullif(avg(abs(diff12)), 0) AS scale FROM series_differences GROUP BY item_id
)
SELECT
    item_id,
    model,
    split,
    count(*)::INT AS n,
    avg(e) AS me,
    sqrt(avg(e * e)) AS rmse,
    avg(abs(e)) AS mae,
    CASE WHEN bool_and(y <> 0) THEN avg(100 * e / nullif(y, 0)) END AS mpe,
    CASE WHEN bool_and(y <> 0) THEN avg(abs(100 * e / nullif(y, 0))) END AS mape,
    avg(abs(e)) / scale AS mase,
    CASE WHEN sum((e - mean_e) ** 2) >= 1e-9
        THEN sum((e - mean_e) * (last_e - mean_e)) / sum((e - mean_e) ** 2) END AS acf1,
    CASE WHEN split = 'test' AND bool_and(last_y <> 0) THEN sqrt(
        sum((e / nullif(last_y, 0)) ** 2) / nullif(sum(((y - last_y) / nullif(last_y, 0)) ** 2), 0)
    ) END AS theil_u
FROM lagged JOIN scales USING (item_id)
GROUP BY item_id, model, split, scale
