-- One row per delivered extract, with its header.
-- uses: split_lines
SELECT
    h.file_path,
    h.entity,
    h.header_line_id,
    CASE WHEN h.text = '' OR h.fields IS NULL THEN [] ELSE h.fields END AS header,
    (
        SELECT count(*) FROM extract_lines l
        WHERE l.file_path = h.file_path AND l.line_id > h.line_id AND l.line_text <> ''
    ) AS data_lines
FROM split_lines h
WHERE h.line_id = h.header_line_id
