-- Centred averages of order 3 and 12.
-- uses: training_series
SELECT
    item_id,
    month_start,
    y,
    CASE WHEN t BETWEEN 2 AND n - 1
        THEN avg(y) OVER (months ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) END AS ma3,
    CASE WHEN t BETWEEN 7 AND n - 6 THEN (
        avg(y) OVER (months ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING)
        + avg(y) OVER (months ROWS BETWEEN 5 PRECEDING AND 6 FOLLOWING)
    ) / 2 END AS ma12
FROM training_series
WINDOW months AS (PARTITION BY item_id ORDER BY t)
