-- Every clean sale of a menu item with its store, year and month.
-- uses: clean_sales
SELECT
    sale_date,
    year(sale_date)::INT AS year,
    month(sale_date)::INT AS month,
    item_id,
    store_id,
    price,
    item_count
FROM clean_sales JOIN menu_items USING (item_id)
