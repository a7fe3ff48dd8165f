-- The published form of the monthly units.
-- uses: monthly_units
SELECT
    year(month_start)::INT AS year,
    month(month_start)::INT AS month,
    item_id,
    store_id,
    units::INT AS monthly_units_sold
FROM monthly_units
