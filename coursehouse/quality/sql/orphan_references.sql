-- References that are null, unknown or arrived later than the referring row.
-- uses: arrived_cells, declared_columns
WITH cells AS (
    FROM arrived_cells JOIN declared_columns USING (entity, column_name)
    WHERE kept AND kind = 'BIGINT'
)
SELECT
    child.entity,
    child.row_id,
    column_name,
    value::BIGINT AS ref_id,
    CASE WHEN value IS NULL THEN 'null' WHEN parent.row_id IS NULL THEN 'unknown' ELSE 'late' END
        AS problem,
    (parent.extract_date - child.extract_date)::INTEGER AS days_late
FROM (FROM cells WHERE place > 1) child
LEFT JOIN (FROM cells WHERE place = 1) parent USING (column_name, value)
WHERE parent.row_id IS NULL OR parent.extract_date > child.extract_date
