-- The delivered lines that typing and cleaning keep.
-- uses: sales_csv_load
SELECT *
FROM (
    SELECT
        file_id,
        line_no,
        TRY_CAST(trim(sale_date, ' ') AS DATE) AS sale_day,
        item_id,
        TRY_CAST(TRY_CAST(trim(item_count, ' ') AS DECIMAL(38, 0)) AS INT) AS units
    FROM sales_csv_load
    WHERE regexp_full_match(trim(sale_date, ' '), '[1-9]\d{3}-\d{2}-\d{2}')
        AND regexp_full_match(trim(item_count, ' '), '[+-]?(\d+\.?\d*|\.\d+)')
)
WHERE sale_day IS NOT NULL AND item_id IS NOT NULL AND units >= 0
