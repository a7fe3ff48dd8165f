-- Item months with copies of a clean row, and what the copies after the first add.
-- uses: clean_sales
SELECT
    item_id,
    date_trunc('month', sale_date)::DATE AS month_start,
    count(*) AS n_rows,
    sum(item_count)::BIGINT AS units,
    count(*) FILTER (copy_no > 1) AS surplus_rows,
    sum(item_count) FILTER (copy_no > 1)::BIGINT AS surplus_units
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY sale_date, item_id, price, item_count, loaded_at) AS copy_no
    FROM clean_sales
)
GROUP BY ALL
HAVING surplus_rows > 0
