-- Each drifted column with the bronze rows, values and silver rows of its file.
-- uses: drifted_columns, delivered_lines, inserted_lines, missing_markers
WITH sound AS (FROM delivered_lines WHERE defect IS NULL)
SELECT
    file_path,
    column_name,
    drift,
    count(line_id) AS bronze_rows,
    count(*) FILTER (fields[list_position(header, column_name)] NOT IN (FROM missing_markers))
        AS values_kept,
    coalesce(max(inserted), 0) AS silver_rows
FROM drifted_columns
LEFT JOIN sound USING (file_path)
LEFT JOIN (SELECT file_path, count(*) AS inserted FROM inserted_lines GROUP BY ALL) USING (file_path)
GROUP BY file_path, column_name, drift
