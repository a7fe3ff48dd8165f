-- The first six observed months of every item.
-- uses: monthly_units
SELECT
    item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY month_start)::INT AS row_no,
    month_start,
    store_id,
    units::INT AS monthly_units_sold
FROM monthly_units
QUALIFY row_no <= 6
