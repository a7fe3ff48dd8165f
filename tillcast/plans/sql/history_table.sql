-- The labelled history of every item beside the same month a year earlier.
-- uses: regular_series
SELECT
    item_id,
    'Item ID: ' || item_id AS label,
    item_name,
    store_name,
    month_start,
    y,
    lag(y, 12) OVER (PARTITION BY item_id ORDER BY t) AS y_year_ago,
    (y - y_year_ago) / nullif(y_year_ago, 0) AS growth
FROM regular_series
JOIN menu_items USING (item_id)
LEFT JOIN restaurants ON restaurants.store_id = menu_items.store_id
