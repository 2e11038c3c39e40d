-- Malformed lines, unreadable values and missing ids.
-- uses: delivered_lines, delivered_cells
SELECT line_id, '*' AS column_name, file_path, defect AS problem, line_text AS raw_value
FROM delivered_lines WHERE defect IS NOT NULL
UNION ALL
SELECT line_id, column_name, file_path, 'unreadable', text
FROM delivered_cells WHERE value IS NULL AND NOT missing
UNION ALL
SELECT line_id, column_name, file_path, 'missing_id', NULL
FROM delivered_cells WHERE place = 1 AND missing
