-- Table sizes and the findings of the checks on typed sales.
-- uses: typed_sales, clean_sales
SELECT
    count(*) AS total_sales,
    (SELECT count(*) FROM menu_items) AS total_items,
    (SELECT count(*) FROM restaurants) AS total_restaurants,
    count(*) FILTER (sale_date IS NULL) AS null_dates,
    min(sale_date) AS min_date,
    max(sale_date) AS max_date,
    count(*) FILTER (menu_items.item_id IS NULL) AS invalid_item_id,
    count(*) FILTER (item_count IS NULL OR item_count < 0) AS invalid_item_count,
    (SELECT count(*) FROM clean_sales) AS clean_rows,
    count(*) - (SELECT count(*) FROM clean_sales) AS dropped_rows
FROM typed_sales LEFT JOIN menu_items USING (item_id)
