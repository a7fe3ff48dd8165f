-- The raw values that typing turns into null.
WITH raw_values AS (
    SELECT *, trim(raw_value, ' ') AS text
    FROM raw_sales UNPIVOT (raw_value FOR column_name IN (sale_date, price, item_count))
)
SELECT
    column_name,
    raw_value,
    count(*) AS n_rows,
    min(loaded_at)::DATE AS first_loaded,
    max(loaded_at)::DATE AS last_loaded
FROM raw_values
WHERE CASE
    WHEN column_name = 'sale_date'
        THEN NOT regexp_full_match(text, '[1-9]\d{3}-\d{2}-\d{2}') OR TRY_CAST(text AS DATE) IS NULL
    WHEN NOT regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)') THEN true
    WHEN column_name = 'price'
        THEN TRY_CAST(TRY_CAST(text AS DECIMAL(38, 2)) AS DECIMAL(10, 2)) IS NULL
    ELSE TRY_CAST(TRY_CAST(text AS DECIMAL(38, 0)) AS INT) IS NULL
END
GROUP BY ALL
