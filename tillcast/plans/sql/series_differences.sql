-- Ordinary and seasonal differences.
-- uses: training_series
SELECT
    item_id,
    month_start,
    y,
    y - lag(y) OVER months AS diff1,
    y - 2 * lag(y) OVER months + lag(y, 2) OVER months AS diff2,
    y - lag(y, 12) OVER months AS diff12,
    y - lag(y) OVER months - lag(y, 12) OVER months + lag(y, 13) OVER months AS diff12_1
FROM training_series
WINDOW months AS (PARTITION BY item_id ORDER BY t)
