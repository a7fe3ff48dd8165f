-- Classes by the volume and the variability of 2021.
-- uses: regular_series
WITH volumes AS (
    SELECT
        item_id,
        sum(y::HUGEINT) AS total,
        count(*) * sum(y::HUGEINT * y::HUGEINT) - total * total AS spread,
        stddev_pop(y) / nullif(avg(y), 0) AS cv
    FROM regular_series
    WHERE year(month_start) = 2021
    GROUP BY item_id
), ranked AS (
    SELECT
        *,
        row_number() OVER by_volume AS volume_rank,
        sum(total) OVER by_volume - total AS earlier,
        sum(total) OVER () AS overall
    FROM volumes
    WINDOW by_volume AS (ORDER BY total DESC, item_id)
)
SELECT
    item_id,
    total::BIGINT AS units,
    volume_rank,
    earlier / nullif(overall, 0) AS share_before,
    CASE WHEN 5 * earlier < 4 * overall THEN 'A' WHEN 20 * earlier < 19 * overall THEN 'B' ELSE 'C' END
        AS abc,
    cv,
    CASE
        WHEN total > 0 AND 4 * spread <= total * total THEN 'X'
        WHEN total > 0 AND spread <= total * total THEN 'Y'
        ELSE 'Z'
    END AS xyz
FROM ranked
