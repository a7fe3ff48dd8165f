-- The typed sales that have a date, an item and a count of zero or more.
-- uses: typed_sales
SELECT *
FROM typed_sales
WHERE sale_date IS NOT NULL AND item_id IS NOT NULL AND item_count >= 0
