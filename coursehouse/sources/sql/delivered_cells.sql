-- Each declared column of each sound line; value is its text if that can be read.
-- uses: delivered_lines, declared_columns, missing_markers
WITH texts AS (
    SELECT
        line_id, file_path, header_line_id, entity, place, column_name, kind,
        fields[list_position(header, column_name)] AS text,
        trim(fields[list_position(header, column_name)], ' ') AS bare
    FROM delivered_lines JOIN declared_columns USING (entity)
    WHERE defect IS NULL
),
judged AS (
    SELECT *, text IS NULL OR text IN (FROM missing_markers) AS missing FROM texts
)
SELECT
    *,
    CASE
        WHEN missing THEN NULL
        WHEN kind = 'VARCHAR' THEN text
        WHEN kind = 'DATE' THEN CASE
            WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d') AND bare >= '0001'
                AND try_cast(bare AS DATE) IS NOT NULL THEN bare
        END
        WHEN NOT regexp_full_match(bare, '[+-]?\d+(\.\d+)?') THEN NULL
        WHEN kind = 'DOUBLE' THEN CASE WHEN isfinite(try_cast(bare AS DOUBLE)) THEN bare END
        WHEN kind = 'DECIMAL(18,2)' THEN try_cast(bare AS DECIMAL(18,2))::VARCHAR
        WHEN regexp_matches(bare, '\.\d*[1-9]') THEN NULL
        WHEN kind = 'INTEGER' THEN try_cast(split_part(bare, '.', 1) AS INTEGER)::VARCHAR
        ELSE try_cast(split_part(bare, '.', 1) AS BIGINT)::VARCHAR
    END AS value
FROM judged
