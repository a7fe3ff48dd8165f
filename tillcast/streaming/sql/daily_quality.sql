-- The findings of the checks per day of loading.
-- uses: typed_sales
SELECT
    loaded_at::DATE AS load_day,
    count(*) AS n_rows,
    count(*) FILTER (sale_date IS NULL) AS null_dates,
    count(*) FILTER (menu_items.item_id IS NULL) AS invalid_item_id,
    count(*) FILTER (item_count IS NULL OR item_count < 0) AS invalid_item_count,
    count(typed_sales.item_id) FILTER (sale_date IS NOT NULL AND item_count >= 0) AS clean_rows,
    count(*) FILTER (sale_date < loaded_at::DATE - 1) AS late_rows,
    count(*) FILTER (sale_date > loaded_at::DATE) AS future_rows,
    min(sale_date) AS min_date,
    max(sale_date) AS max_date
FROM typed_sales LEFT JOIN menu_items USING (item_id)
GROUP BY ALL
