-- The columns of monthly demand, with the smallest value of each as an example.
-- uses: monthly_demand
SELECT
    unnest([1, 2, 3, 4, 5]) AS column_no,
    unnest(['year', 'month', 'item_id', 'store_id', 'monthly_units_sold']) AS column_name,
    unnest(['int', 'int', 'bigint', 'bigint', 'int']) AS data_type,
    count(*) AS n_rows,
    unnest([min(year), min(month), min(item_id), min(store_id), min(monthly_units_sold)])::VARCHAR
        AS example
FROM monthly_demand
