-- Monthly demand numbered by item, year and month.
-- uses: monthly_demand
SELECT row_number() OVER (ORDER BY item_id, year, month) AS row_no, * FROM monthly_demand
