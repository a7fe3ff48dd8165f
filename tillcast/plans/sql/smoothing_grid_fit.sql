-- The tuned weights and the error of each grid fit.
-- uses: grid_fits
SELECT item_id, model, n, alpha, nullif(beta, 0) AS beta, nullif(gamma, 0) AS gamma, sse, sigma2
FROM grid_fits
