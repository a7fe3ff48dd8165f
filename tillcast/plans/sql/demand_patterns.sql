-- Each series classed by the months per selling month and the variation of their sizes.
-- uses: regular_series
SELECT
    item_id,
    count(*)::INT AS n,
    count(size)::INT AS n_positive,
    n / nullif(n_positive, 0) AS months_per_sale,
    var_pop(size) / avg(size) ** 2 AS cv2,
    CASE
        WHEN n_positive = 0 THEN 'unsold'
        WHEN 100 * n_positive * sum(size * size) > 149 * sum(size) * sum(size)
            THEN if(100 * n > 132 * n_positive, 'lumpy', 'erratic')
        ELSE if(100 * n > 132 * n_positive, 'intermittent', 'smooth')
    END AS pattern
FROM (SELECT item_id, nullif(y, 0)::HUGEINT AS size FROM regular_series)
GROUP BY item_id
