-- Three months of forecasts with bounds from each grid fit.
-- uses: grid_fits
SELECT
    item_id,
    model,
    make_date(2021, 9 + horizon, 1) AS month_start,
    horizon,
    level + horizon * trend + season[horizon] AS yhat,
    sqrt(sigma2 * (
        1 + if(horizon > 1, (alpha + beta) ** 2, 0) + if(horizon > 2, (alpha + 2 * beta) ** 2, 0)
    )) AS se,
    yhat - 1.2815515655 * se AS lo80,
    yhat + 1.2815515655 * se AS hi80,
    yhat - 1.9599639845 * se AS lo95,
    yhat + 1.9599639845 * se AS hi95
FROM (SELECT *, unnest([1, 2, 3]) AS horizon FROM grid_fits)
