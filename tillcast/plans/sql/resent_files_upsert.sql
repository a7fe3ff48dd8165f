-- Monthly units from the raw table and from the current delivery of each file name.
-- uses: monthly_units, clean_delivered_lines
WITH in_force AS (
    SELECT file_id
    FROM sales_files
    WHERE csv_text <> ''
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) = 1
), delivered AS (
    SELECT item_id, date_trunc('month', sale_day)::DATE AS month_start, sum(units)::BIGINT AS units
    FROM clean_delivered_lines SEMI JOIN in_force USING (file_id)
    GROUP BY ALL
)
SELECT
    item_id,
    month_start,
    menu_items.store_id,
    coalesce(monthly_units.units, 0) AS history_units,
    coalesce(delivered.units, 0) AS file_units,
    history_units + file_units AS units
FROM monthly_units FULL JOIN delivered USING (item_id, month_start) JOIN menu_items USING (item_id)
