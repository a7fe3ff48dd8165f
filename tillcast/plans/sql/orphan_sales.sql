-- Sales whose item id is null or not on the menu.
-- uses: typed_sales
SELECT
    item_id,
    count(*) AS n_rows,
    count(*) FILTER (is_clean) AS clean_rows,
    coalesce(sum(item_count) FILTER (is_clean), 0)::BIGINT AS lost_units,
    min(sale_date) AS first_date,
    max(sale_date) AS last_date
FROM (
    SELECT *, sale_date IS NOT NULL AND item_id IS NOT NULL AND item_count >= 0 AS is_clean
    FROM typed_sales ANTI JOIN menu_items USING (item_id)
)
GROUP BY item_id
