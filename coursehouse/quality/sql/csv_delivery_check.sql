-- Per folder and entity, whether the file is there, filled and as declared.
-- uses: delivered_files, declared_columns
WITH expected AS (
    SELECT entity, list(column_name ORDER BY place) AS declared FROM declared_columns GROUP BY ALL
),
found AS (
    SELECT
        file_path[:-length(entity) - 10] AS folder,
        entity,
        data_lines,
        [name FOR name IN declared IF NOT list_contains(header, name)] AS absent,
        [name FOR name IN header IF NOT list_contains(declared, name)] AS extra
    FROM delivered_files JOIN expected USING (entity)
),
wanted AS (
    SELECT DISTINCT folder, unnest((SELECT list(entity) FROM expected)) AS entity FROM found
)
SELECT
    folder,
    entity,
    CASE
        WHEN data_lines IS NULL THEN 'missing'
        WHEN len(absent) > 0 OR len(extra) > 0 THEN 'drifted'
        WHEN data_lines = 0 THEN 'empty'
        ELSE 'ok'
    END AS status,
    data_lines,
    CASE WHEN len(absent) = 0 THEN '' ELSE array_to_string(absent, ',') END AS missing_columns,
    CASE WHEN len(extra) = 0 THEN '' ELSE array_to_string(extra, ',') END AS extra_columns
FROM wanted LEFT JOIN found USING (folder, entity)
