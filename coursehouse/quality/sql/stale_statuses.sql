-- Ids whose first status, which silver keeps, differs from their latest one.
-- uses: arrived_enrollments, arrived_payments
WITH versions AS (
    SELECT
        'enrollments' AS entity, enrollment_id AS id, coalesce(status, 'active') AS status,
        src_seq, extract_date
    FROM arrived_enrollments
    UNION ALL
    SELECT 'payments', payment_id, status, src_seq, extract_date FROM arrived_payments
),
ends AS (
    SELECT
        entity,
        first(status ORDER BY src_seq) AS stored_status,
        last(status ORDER BY src_seq) AS latest_status,
        last(extract_date ORDER BY src_seq) - first(extract_date ORDER BY src_seq) AS days
    FROM versions
    WHERE id IS NOT NULL
    GROUP BY entity, id
)
SELECT entity, stored_status, latest_status, count(*) AS row_count, avg(days) AS avg_days_later
FROM ends
WHERE stored_status IS DISTINCT FROM latest_status
GROUP BY ALL
