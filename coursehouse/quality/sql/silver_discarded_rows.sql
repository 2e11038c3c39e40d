-- The raw rows that silver drops, and why.
-- uses: arrived_cells, declared_columns
WITH compared AS (
    SELECT
        entity,
        cell.src_seq,
        row_id,
        cell.kept,
        string_agg(column_name, ',' ORDER BY place)
            FILTER (row_id IS NOT NULL AND cell.value IS DISTINCT FROM winner.value) AS changed,
        cell.copies - cell.kept::INTEGER AS row_count
    FROM arrived_cells cell
    JOIN declared_columns USING (entity, column_name)
    LEFT JOIN (FROM arrived_cells WHERE kept) winner USING (entity, row_id, column_name)
    GROUP BY ALL
)
SELECT
    entity,
    src_seq,
    row_id,
    CASE
        WHEN row_id IS NULL THEN 'null_id'
        WHEN kept THEN 'copy'
        WHEN changed IS NULL THEN 'resend'
        ELSE 'correction'
    END AS reason,
    changed AS changed_columns,
    row_count
FROM compared
WHERE row_count > 0
