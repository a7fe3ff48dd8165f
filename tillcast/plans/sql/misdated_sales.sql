-- Clean sales dated after their load or over a year before it, per menu item.
-- uses: clean_sales
SELECT
    item_id,
    count(*) FILTER (delay < 0) AS future_rows,
    count(*) FILTER (delay > 365) AS stale_rows,
    sum(item_count) FILTER (delay < 0 OR delay > 365)::BIGINT AS units,
    date_diff('month', min(sale_date), min(sale_date) FILTER (delay BETWEEN 0 AND 365))::INT AS months_added
FROM (SELECT *, loaded_at::DATE - sale_date AS delay FROM clean_sales JOIN menu_items USING (item_id))
GROUP BY item_id
HAVING future_rows + stale_rows > 0
