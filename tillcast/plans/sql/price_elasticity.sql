-- The line of log monthly units on the log of the mean price paid, per item.
-- uses: clean_sales
WITH months AS (
    SELECT
        item_id,
        ln(sum(item_count)) AS u,
        ln(sum(price * item_count)::DOUBLE / sum(item_count)) AS p
    FROM clean_sales JOIN menu_items USING (item_id)
    WHERE price > 0 AND item_count > 0
    GROUP BY item_id, date_trunc('month', sale_date)
)
SELECT
    item_id,
    count(*)::INT AS n_months,
    CASE WHEN regr_sxx(u, p) >= 1e-9 THEN regr_slope(u, p) END AS elasticity,
    CASE WHEN regr_sxx(u, p) >= 1e-9 THEN regr_intercept(u, p) END AS intercept,
    CASE WHEN least(regr_sxx(u, p), regr_syy(u, p)) >= 1e-9 THEN corr(u, p) ** 2 END AS r2
FROM months
GROUP BY item_id
HAVING count(*) >= 6
