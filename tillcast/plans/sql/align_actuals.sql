-- Every forecast beside the actual of its month.
-- uses: prediction_intervals, regular_series
SELECT
    item_id,
    model,
    month_start,
    horizon,
    y AS actual,
    is_filled,
    yhat,
    y - yhat AS error,
    100 * (y - yhat) / nullif(y, 0) AS pct_error
FROM prediction_intervals JOIN regular_series USING (item_id, month_start)
