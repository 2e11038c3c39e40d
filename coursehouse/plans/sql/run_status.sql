-- The outcome of running the deliveries through all layers of an empty lakehouse.
-- uses: declared_columns, delivered_files, delivered_cells, bronze_payments, bronze_activity
WITH loads AS (
    SELECT entity, count(line_id) AS lines, count(DISTINCT value) AS ids
    FROM (SELECT DISTINCT entity FROM delivered_files)
    LEFT JOIN (FROM delivered_cells WHERE place = 1) USING (entity)
    GROUP BY ALL
),
entities AS (
    FROM (SELECT DISTINCT entity FROM declared_columns) LEFT JOIN loads USING (entity)
),
kept AS (
    SELECT 'payments' AS entity, first(student_id ORDER BY line_id) AS student_id
    FROM bronze_payments WHERE payment_id IS NOT NULL GROUP BY payment_id
    UNION
    SELECT 'activity', first(student_id ORDER BY line_id)
    FROM bronze_activity WHERE activity_id IS NOT NULL GROUP BY activity_id
),
summaries AS (
    SELECT entity, count(kept.entity) AS students
    FROM loads LEFT JOIN kept USING (entity)
    WHERE entity IN ('payments', 'activity')
    GROUP BY ALL
),
marts(table_name, row_count) AS (
    VALUES
        ('student_payment_summary', (SELECT students FROM summaries WHERE entity = 'payments')),
        ('student_activity_summary', (SELECT students FROM summaries WHERE entity = 'activity')),
        ('student_dashboard', (
            SELECT ids FROM loads WHERE entity = 'students' AND (SELECT count(*) FROM summaries) = 2
        ))
)
SELECT
    'bronze' AS layer,
    entity || '_raw' AS table_name,
    if(lines IS NULL, 'skipped', 'loaded') AS status,
    lines AS row_count
FROM entities
UNION ALL
SELECT 'silver', entity, if(ids IS NULL, 'skipped', 'loaded'), ids FROM entities
UNION ALL
SELECT 'gold', table_name, if(row_count IS NULL, 'failed', 'created'), row_count FROM marts
