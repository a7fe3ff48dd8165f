-- Every month of every series, on the training or the held-out side.
-- uses: regular_series
SELECT
    item_id,
    month_start,
    y,
    if(month_start <= DATE '2021-09-01', 'train', 'test') AS split,
    CASE split WHEN 'test' THEN season - 9 END AS horizon
FROM regular_series
