-- Extremes, quartiles, mean and missing count of each column of monthly demand.
-- uses: monthly_demand, profile_columns
SELECT
    column_name,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median,
    avg(value) AS mean,
    quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value,
    n_rows - count(value) AS n_missing
FROM profile_columns LEFT JOIN (
    SELECT column_name, value::DOUBLE AS value
    FROM monthly_demand
    UNPIVOT (value FOR column_name IN (year, month, item_id, store_id, monthly_units_sold))
) USING (column_name)
GROUP BY column_name, n_rows
