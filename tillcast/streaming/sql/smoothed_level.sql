-- Simple exponential smoothing of every whole series with the weight 0.3.
-- uses: regular_series
WITH RECURSIVE steps AS (
    SELECT item_id, month_start AS first_month, t AS n, y::BIGINT AS units, 0::DOUBLE AS sse, y AS yhat
    FROM regular_series
    WHERE t = 1
    UNION ALL
    SELECT item_id, first_month, t, units + y::BIGINT, sse + (y - yhat) ** 2, yhat + 0.3 * (y - yhat)
    FROM steps JOIN regular_series USING (item_id)
    WHERE t = n + 1
)
SELECT * FROM steps QUALIFY n = max(n) OVER (PARTITION BY item_id)
