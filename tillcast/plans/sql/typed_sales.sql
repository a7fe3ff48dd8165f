-- Every raw sale with its text read as a day and two numbers; anything else is null.
SELECT
    CASE WHEN regexp_full_match(trim(sale_date, ' '), '[1-9]\d{3}-\d{2}-\d{2}')
        THEN TRY_CAST(trim(sale_date, ' ') AS DATE) END AS sale_date,
    item_id,
    CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?(\d+\.?\d*|\.\d+)')
        THEN TRY_CAST(TRY_CAST(trim(price, ' ') AS DECIMAL(38, 2)) AS DECIMAL(10, 2)) END AS price,
    CASE WHEN regexp_full_match(trim(item_count, ' '), '[+-]?(\d+\.?\d*|\.\d+)')
        THEN TRY_CAST(TRY_CAST(trim(item_count, ' ') AS DECIMAL(38, 0)) AS INT) END AS item_count,
    loaded_at
FROM raw_sales
