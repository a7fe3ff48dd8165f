-- Clean units per menu item and month, as 64-bit sums.
-- uses: clean_sales
SELECT
    item_id,
    store_id,
    date_trunc('month', sale_date)::DATE AS month_start,
    sum(item_count)::BIGINT AS units
FROM clean_sales JOIN menu_items USING (item_id)
GROUP BY ALL
