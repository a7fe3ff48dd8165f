-- The five smallest distinct raw date texts.
SELECT row_number() OVER (ORDER BY sale_date NULLS LAST)::INT AS row_no, sale_date
FROM (SELECT DISTINCT sale_date FROM raw_sales)
QUALIFY row_no <= 5
