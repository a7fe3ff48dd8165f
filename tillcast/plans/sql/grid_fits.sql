-- The best grid point of each item and classic model, with its residuals and final states.
-- uses: training_series
WITH RECURSIVE series AS (
    SELECT item_id, n, list(y ORDER BY t) AS ys FROM training_series GROUP BY ALL
), trend_grid AS (
    SELECT * FROM unnest([10, 30, 50, 70, 90]) AS alphas(a) JOIN unnest([1, 10, 30]) AS betas(b) ON b <= a
), grid(model, min_months, k, alpha, beta, gamma) AS (
    SELECT 'ses', 3, 2, range / 100, 0::DOUBLE, 0::DOUBLE FROM range(1, 100)
    UNION ALL
    SELECT 'holt', 5, 4, a / 100, b / 100, 0 FROM trend_grid
    UNION ALL
    SELECT 'holt_winters', 24, 16, a / 100, b / 100, g / 100
    FROM trend_grid JOIN unnest([5, 25, 45]) AS gammas(g) ON g < 100 - a
), starts AS (
    SELECT
        *,
        CASE model
            WHEN 'ses' THEN 0
            WHEN 'holt' THEN ys[2] - ys[1]
            ELSE (list_avg(ys[13:24]) - list_avg(ys[1:12])) / 12
        END AS trend,
        if(model = 'holt_winters', list_avg(ys[1:12]) - 6.5 * trend, ys[1] - trend) AS level
    FROM series JOIN grid ON n >= min_months
), steps AS (
    SELECT
        *,
        [if(model = 'holt_winters', ys[i] - level - i * trend, 0) FOR i IN range(1, 13)] AS season,
        []::DOUBLE[] AS residuals
    FROM starts
    UNION ALL
    SELECT * EXCLUDE (e) REPLACE (
        trend + beta * e AS trend,
        level + trend + alpha * e AS level,
        list_append(season[2:], season[1] + gamma * e) AS season,
        list_append(residuals, e) AS residuals
    )
    FROM (SELECT *, ys[len(residuals) + 1] - level - trend - season[1] AS e FROM steps)
    WHERE len(residuals) < n
), near_best AS (
    SELECT *, list_dot_product(residuals, residuals) AS sse
    FROM steps
    WHERE len(residuals) = n
    QUALIFY sse <= 1e-9 + (1 + 1e-9) * min(sse) OVER (PARTITION BY item_id, model)
)
SELECT *, sse / (n - k) AS sigma2
FROM near_best
QUALIFY row_number() OVER (PARTITION BY item_id, model ORDER BY alpha, beta, gamma) = 1
