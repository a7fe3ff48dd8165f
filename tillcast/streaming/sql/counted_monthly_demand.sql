-- Clean rows and units per menu item and month.
-- uses: attach_store
SELECT year, month, item_id, store_id, count(*) AS n_rows, sum(item_count)::BIGINT AS units
FROM attach_store
GROUP BY ALL
