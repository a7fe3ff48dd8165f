-- The classic models, their mean and two naive rules, on the items that have all three fits.
-- uses: align_actuals, regular_series
WITH tuned AS (
    SELECT * FROM align_actuals QUALIFY count(*) OVER (PARTITION BY item_id) = 9
), rules AS (
    SELECT
        item_id,
        month_start,
        y,
        max(y) FILTER (month_start = DATE '2021-09-01') OVER (PARTITION BY item_id) AS naive,
        lag(y, 12) OVER (PARTITION BY item_id ORDER BY t) AS seasonal_naive
    FROM regular_series SEMI JOIN tuned USING (item_id)
    QUALIFY month_start > DATE '2021-09-01'
), forecasts AS (
    SELECT item_id, month_start, model, yhat FROM tuned
    UNION ALL SELECT item_id, month_start, 'combined', avg(yhat) FROM tuned GROUP BY ALL
    UNION ALL SELECT item_id, month_start, 'naive', naive FROM rules
    UNION ALL SELECT item_id, month_start, 'seasonal_naive', seasonal_naive FROM rules
), errors AS (
    SELECT
        *,
        y - yhat AS e,
        sum(abs(y - naive) - abs(y - yhat)) OVER (PARTITION BY item_id, model) AS lead_on_naive
    FROM forecasts JOIN rules USING (item_id, month_start)
)
SELECT
    model,
    count(DISTINCT item_id) AS n_items,
    avg(e) AS me,
    avg(abs(e)) AS mae,
    sqrt(avg(e * e)) AS rmse,
    sum(abs(e)) / nullif(sum(y), 0) AS wape,
    avg(abs(e)) / nullif(avg(abs(y - naive)), 0) AS relative_mae,
    count(DISTINCT item_id) FILTER (lead_on_naive > 1e-6) AS n_better
FROM errors
GROUP BY model
