-- Every month from an item's first through 2021-12, with gaps as 0.
-- uses: monthly_units
WITH calendar AS (
    SELECT
        item_id,
        store_id,
        unnest(generate_series(min(month_start), DATE '2021-12-01', INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM monthly_units
    GROUP BY item_id, store_id
)
SELECT
    item_id,
    calendar.store_id,
    month_start,
    coalesce(units, 0)::DOUBLE AS y,
    units IS NULL AS is_filled,
    row_number() OVER (PARTITION BY item_id ORDER BY month_start)::INT AS t,
    month(month_start)::INT AS season
FROM calendar LEFT JOIN monthly_units USING (item_id, month_start)
