-- Rows and units by month of loading and by what becomes of them.
-- uses: typed_sales
SELECT
    date_trunc('month', loaded_at)::DATE AS load_month,
    CASE
        WHEN sale_date IS NULL THEN 'no_date'
        WHEN typed_sales.item_id IS NULL THEN 'no_item'
        WHEN item_count IS NULL THEN 'no_count'
        WHEN item_count < 0 THEN 'negative_count'
        WHEN menu_items.item_id IS NULL THEN 'unknown_item'
        ELSE 'kept'
    END AS outcome,
    count(*) AS n_rows,
    coalesce(sum(item_count), 0)::BIGINT AS units
FROM typed_sales LEFT JOIN menu_items USING (item_id)
GROUP BY ALL
