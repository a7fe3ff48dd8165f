-- Croston's method on the training series that sell in few months.
-- uses: training_series, train_test_split
WITH sales AS (
    SELECT *, (t - lag(t, 1, 0) OVER (PARTITION BY item_id ORDER BY t))::DOUBLE AS wait
    FROM training_series
    WHERE y > 0
), fits AS (
    SELECT
        item_id,
        n,
        count(*)::INT AS n_positive,
        list_reduce(list(y ORDER BY t), lambda old, new: old + 0.1 * (new - old)) AS mean_size,
        list_reduce(list(wait ORDER BY t), lambda old, new: old + 0.1 * (new - old)) AS mean_interval
    FROM sales
    GROUP BY item_id, n
    HAVING 100 * n > 132 * count(*)
)
SELECT
    fits.*,
    mean_size / mean_interval AS yhat,
    sqrt(avg((y - mean_size / mean_interval) ** 2)) AS test_rmse
FROM fits JOIN train_test_split USING (item_id)
WHERE split = 'test'
GROUP BY ALL
