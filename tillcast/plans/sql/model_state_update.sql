-- The states of the grid fits after the three held-out months, and the forecasts from them.
-- uses: grid_fits, regular_series
WITH RECURSIVE states AS (
    SELECT item_id, model, alpha, beta, gamma, n, level, trend, season FROM grid_fits
    UNION ALL
    SELECT * EXCLUDE (e) REPLACE (
        n + 1 AS n,
        level + trend + alpha * e AS level,
        trend + beta * e AS trend,
        list_append(season[2:], season[1] + gamma * e) AS season
    )
    FROM (
        SELECT states.*, y - level - trend - states.season[1] AS e
        FROM states JOIN regular_series ON regular_series.item_id = states.item_id AND t = n + 1
    )
)
SELECT
    item_id,
    model,
    n AS n_seen,
    level AS level_state,
    CASE WHEN model <> 'ses' THEN trend END AS trend_state,
    level + trend + season[1] AS yhat_1,
    level + 2 * trend + season[2] AS yhat_2,
    level + 3 * trend + season[3] AS yhat_3
FROM states
QUALIFY n = max(n) OVER (PARTITION BY item_id)
