-- The months of every series through 2021-09, with their number n.
-- uses: regular_series
SELECT item_id, month_start, t, y, count(*) OVER (PARTITION BY item_id)::INT AS n
FROM regular_series
WHERE month_start <= DATE '2021-09-01'
