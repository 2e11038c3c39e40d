-- Each delivered column's type, judged from all of its values.
-- uses: delivered_files, delivered_lines, missing_markers
WITH named AS (
    SELECT DISTINCT file_path, column_name, list_position(header, column_name)::INTEGER AS position
    FROM (SELECT *, unnest(header) AS column_name FROM delivered_files)
),
cells AS (
    SELECT
        named.*,
        line_id,
        CASE WHEN fields[position] NOT IN (FROM missing_markers) THEN fields[position] END AS value
    FROM named LEFT JOIN (FROM delivered_lines WHERE defect IS NULL) USING (file_path)
)
SELECT
    file_path,
    column_name,
    position,
    CASE
        WHEN count(line_id) = 0 THEN 'string'
        WHEN count(line_id) = count(*) FILTER (
            regexp_full_match(value, ' *[+-]?\d+ *') AND try_cast(value AS BIGINT) IS NOT NULL
        ) THEN 'bigint'
        WHEN count(value) = count(*) FILTER (regexp_full_match(value, ' *[+-]?\d+(\.\d+)? *'))
            THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(value) AS value_count,
    count(line_id) - count(value) AS missing_count
FROM cells
GROUP BY file_path, column_name, position
