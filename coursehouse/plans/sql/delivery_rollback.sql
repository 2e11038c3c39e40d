-- The silver rows from files that lack a column, and the first other line with each id.
-- uses: drifted_columns, inserted_lines, delivered_cells
WITH withdrawn AS (SELECT file_path FROM drifted_columns WHERE drift = 'absent'),
remaining AS (
    SELECT entity, value::BIGINT AS row_id, min(line_id) AS new_line_id
    FROM delivered_cells ANTI JOIN withdrawn USING (file_path)
    WHERE place = 1
    GROUP BY ALL
)
SELECT
    entity,
    row_id,
    file_path AS withdrawn_file,
    line_id AS withdrawn_line_id,
    if(new_line_id IS NULL, 'removed', 'replaced') AS outcome,
    new_line_id
FROM inserted_lines SEMI JOIN withdrawn USING (file_path) LEFT JOIN remaining USING (entity, row_id)
