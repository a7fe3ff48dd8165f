-- Units and items per scope, grain and period, against the year before.
-- uses: monthly_units
WITH by_grain AS (
    SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM monthly_units
), totals AS (
    SELECT
        scope,
        CASE scope WHEN 'store' THEN store_id END AS store_id,
        grain,
        date_trunc(grain, month_start)::DATE AS period_start,
        sum(units)::BIGINT AS units,
        count(DISTINCT item_id) AS n_items
    FROM (SELECT *, unnest(['store', 'chain']) AS scope FROM by_grain)
    GROUP BY ALL
)
SELECT
    totals.*,
    earlier.units AS units_year_ago,
    (totals.units - earlier.units) / nullif(earlier.units, 0) AS growth
FROM totals LEFT JOIN totals AS earlier
    ON earlier.scope = totals.scope
    AND earlier.store_id IS NOT DISTINCT FROM totals.store_id
    AND earlier.grain = totals.grain
    AND earlier.period_start = totals.period_start - INTERVAL 1 YEAR
