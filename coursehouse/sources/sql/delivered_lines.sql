-- Every data line with the header of its file, and its defect if it is malformed.
-- uses: split_lines, delivered_files
SELECT
    l.*,
    f.header,
    CASE
        WHEN l.fields IS NULL THEN 'broken_quoting'
        WHEN len(l.fields) > len(f.header) THEN 'too_many_fields'
    END AS defect
FROM split_lines l JOIN delivered_files f USING (file_path)
WHERE l.line_id > f.header_line_id AND l.line_text <> ''
