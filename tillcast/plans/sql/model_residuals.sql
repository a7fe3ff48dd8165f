-- One-step fitted values and errors of each grid fit.
-- uses: grid_fits, training_series
SELECT item_id, model, month_start, y, y - residuals[t] AS fitted, residuals[t] AS residual
FROM grid_fits JOIN training_series USING (item_id)
