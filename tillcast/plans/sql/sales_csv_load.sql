-- The data lines of the delivered sales files, each with its status.
WITH lines AS (
    SELECT file_id, generate_subscripts(all_lines, 1)::INT AS line_no, unnest(all_lines) AS line
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS all_lines
        FROM sales_files
    )
), checked AS (
    SELECT
        *,
        string_split(line, ',') AS fields,
        CASE WHEN regexp_full_match(fields[2], '-?\d+') THEN TRY_CAST(fields[2] AS BIGINT) END AS id,
        CASE
            WHEN len(fields) <> 4 THEN 'bad_width'
            WHEN fields[2] <> '' AND id IS NULL THEN 'bad_id'
            ELSE 'ok'
        END AS status
    FROM lines
    WHERE line NOT IN ('', 'date,item_id,price,item_count')
)
SELECT
    file_id,
    line_no,
    status,
    CASE status WHEN 'ok' THEN nullif(fields[1], '') END AS sale_date,
    CASE status WHEN 'ok' THEN id END AS item_id,
    CASE status WHEN 'ok' THEN nullif(fields[3], '') END AS price,
    CASE status WHEN 'ok' THEN nullif(fields[4], '') END AS item_count,
    CASE WHEN status <> 'ok' THEN line END AS raw_line
FROM checked
