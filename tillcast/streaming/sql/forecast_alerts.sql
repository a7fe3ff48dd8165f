-- The first load at which an item's month passed the upper 95% bound of simple smoothing.
-- uses: clean_sales, prediction_intervals
WITH running AS (
    SELECT
        *,
        sum(item_count) OVER (item_month ORDER BY loaded_at) AS so_far,
        sum(item_count) OVER item_month AS in_all
    FROM (SELECT *, date_trunc('month', sale_date)::DATE AS month_start FROM clean_sales)
    JOIN prediction_intervals USING (item_id, month_start)
    WHERE model = 'ses'
    WINDOW item_month AS (PARTITION BY item_id, month_start)
)
SELECT
    item_id,
    month_start,
    hi95,
    min(loaded_at)::DATE AS alert_day,
    min(so_far)::BIGINT AS units_at_alert,
    in_all::BIGINT AS final_units
FROM running
WHERE so_far > hi95 + 1e-6
GROUP BY ALL
