-- Each column that only a file's header, or only its entity, has.
-- uses: delivered_files, declared_columns
WITH named AS (SELECT file_path, unnest(header) AS column_name FROM delivered_files),
expected AS (SELECT file_path, column_name FROM delivered_files JOIN declared_columns USING (entity))
SELECT *, 'extra' AS drift FROM (FROM named EXCEPT FROM expected)
UNION ALL
SELECT *, 'absent' FROM (FROM expected EXCEPT FROM named)
