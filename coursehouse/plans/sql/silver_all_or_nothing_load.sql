-- Each delivered file's verdict, and the ids that it is the first to bring.
-- uses: delivered_files, delivered_cells, declared_columns, csv_validate_lines, arrived_cells
WITH verdicts AS (
    SELECT
        file_path,
        CASE
            WHEN NOT list_has_all(declared, header) THEN 'unknown_column'
            WHEN list_has_any(problems, ['broken_quoting', 'too_many_fields']) THEN 'malformed'
            WHEN list_contains(problems, 'unreadable') THEN 'unreadable'
            WHEN list_contains(problems, 'missing_id') THEN 'null_id'
            ELSE 'committed'
        END AS status,
        data_lines
    FROM delivered_files
    JOIN (
        SELECT entity, list(column_name) AS declared FROM declared_columns GROUP BY ALL
    ) USING (entity)
    LEFT JOIN (
        SELECT file_path, list(DISTINCT problem) AS problems FROM csv_validate_lines GROUP BY ALL
    ) USING (file_path)
),
winners AS (
    SELECT entity, value, arg_min(file_path, header_line_id) AS file_path
    FROM delivered_cells
    JOIN verdicts USING (file_path)
    ANTI JOIN arrived_cells USING (entity, column_name, value)
    WHERE status = 'committed' AND place = 1
    GROUP BY ALL
)
SELECT verdicts.*, count(value) AS inserted
FROM verdicts LEFT JOIN winners USING (file_path)
GROUP BY ALL
