-- What became of the lines of each sales delivery.
-- uses: sales_csv_load, clean_delivered_lines
SELECT
    file_id,
    file_name,
    count(status) AS n_lines,
    count(*) FILTER (status <> 'ok') AS n_malformed,
    count(*) FILTER (status = 'ok' AND units IS NULL) AS n_invalid,
    count(units) AS n_clean,
    coalesce(sum(units), 0)::BIGINT AS units
FROM sales_files
LEFT JOIN sales_csv_load USING (file_id)
LEFT JOIN clean_delivered_lines USING (file_id, line_no)
GROUP BY ALL
