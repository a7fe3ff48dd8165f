-- Units loaded before and after the 8th of the month that follows the sale.
-- uses: clean_sales
SELECT
    item_id,
    month_start,
    sum(if(is_late, 0, item_count))::BIGINT AS closed_units,
    sum(if(is_late, item_count, 0))::BIGINT AS late_units,
    count(*) FILTER (is_late) AS late_rows
FROM (
    SELECT
        *,
        date_trunc('month', sale_date)::DATE AS month_start,
        loaded_at >= month_start + INTERVAL 1 MONTH + INTERVAL 7 DAYS AS is_late
    FROM clean_sales SEMI JOIN menu_items USING (item_id)
)
GROUP BY ALL
