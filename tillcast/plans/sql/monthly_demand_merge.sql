-- Monthly demand with the first and last load that brought rows of each month.
-- uses: clean_sales
SELECT
    year(sale_date)::INT AS year,
    month(sale_date)::INT AS month,
    item_id,
    store_id,
    sum(item_count)::BIGINT AS units,
    min(load_no)::INT AS first_load,
    max(load_no)::INT AS last_load
FROM (
    SELECT *, least(5, greatest(1, date_diff('month', DATE '2021-08-01', loaded_at))) AS load_no
    FROM clean_sales JOIN menu_items USING (item_id)
)
GROUP BY ALL
