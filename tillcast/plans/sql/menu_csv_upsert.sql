-- The menu after the latest delivered line of each item has replaced or added it.
WITH lines AS (
    SELECT
        file_id,
        received_at,
        generate_subscripts(all_lines, 1) AS line_no,
        string_split(unnest(all_lines), ',') AS fields
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS all_lines
        FROM menu_files
    )
), latest AS (
    SELECT
        TRY_CAST(fields[1] AS BIGINT) AS item_id,
        CASE WHEN regexp_full_match(fields[2], '-?\d+')
            THEN TRY_CAST(fields[2] AS BIGINT) END AS store_id,
        nullif(fields[3], '') AS item_name,
        CASE WHEN regexp_full_match(fields[4], ' *[+-]?(\d+\.?\d*|\.\d+) *')
            THEN TRY_CAST(TRY_CAST(trim(fields[4]) AS DECIMAL(38, 0)) AS INT) END AS kcal,
        CASE WHEN regexp_full_match(fields[5], ' *[+-]?(\d+\.?\d*|\.\d+) *')
            THEN TRY_CAST(TRY_CAST(trim(fields[5]) AS DECIMAL(38, 2)) AS DECIMAL(10, 2))
        END AS unit_cost
    FROM lines
    WHERE len(fields) = 5 AND regexp_full_match(fields[1], '-?\d+') AND item_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY item_id ORDER BY received_at DESC, file_id DESC, line_no DESC
    ) = 1
), changed AS (
    SELECT * FROM latest EXCEPT SELECT * FROM menu_items
)
SELECT *, if(item_id IN (SELECT item_id FROM menu_items), 'updated', 'inserted') AS outcome
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM menu_items ANTI JOIN changed USING (item_id)
