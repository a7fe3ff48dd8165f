-- Runs of filled months, each grouped with the observed month before it.
-- uses: regular_series
SELECT
    item_id,
    min(month_start) FILTER (is_filled) AS gap_start,
    max(month_start) AS gap_end,
    count(*) FILTER (is_filled)::INT AS n_months,
    max(month_start) = DATE '2021-12-01' AS is_open,
    arg_min(y, t) AS units_before
FROM (
    SELECT *, count(*) FILTER (NOT is_filled) OVER (PARTITION BY item_id ORDER BY t) AS run_no
    FROM regular_series
)
GROUP BY item_id, run_no
HAVING count(*) > 1
