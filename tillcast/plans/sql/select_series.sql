-- The dated monthly demand of item 25.
-- uses: monthly_demand
SELECT
    row_number() OVER (ORDER BY year, month)::INT AS row_no,
    make_date(year, month, 1) AS month_start,
    *
FROM monthly_demand
WHERE item_id = 25
