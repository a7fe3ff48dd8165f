-- The simplest grid fit whose held-out error is within 5% of the best.
-- uses: align_actuals
WITH scores AS (
    SELECT
        item_id,
        count(*) OVER (PARTITION BY item_id)::INT AS n_models,
        model,
        sqrt(avg(error ** 2)) AS rmse,
        min(sqrt(avg(error ** 2))) OVER (PARTITION BY item_id) AS best_rmse,
        max(yhat) FILTER (horizon = 1) AS yhat_1,
        max(yhat) FILTER (horizon = 2) AS yhat_2,
        max(yhat) FILTER (horizon = 3) AS yhat_3
    FROM align_actuals
    GROUP BY item_id, model
)
SELECT *
FROM scores
WHERE rmse <= 1.05 * best_rmse + 1e-9
QUALIFY row_number() OVER (
    PARTITION BY item_id ORDER BY list_position(['ses', 'holt', 'holt_winters'], model)
) = 1
