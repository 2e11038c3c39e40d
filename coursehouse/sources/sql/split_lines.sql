-- The lines of all delivered extracts, split and unquoted; null fields mean broken quoting.
WITH marked AS (
    SELECT
        *,
        regexp_extract(
            file_path, '/(students|instructors|courses|enrollments|payments|activity)_raw\.csv$', 1
        ) AS entity,
        min(line_id) OVER (PARTITION BY file_path) AS header_line_id
    FROM extract_lines
),
texts AS (
    SELECT
        *,
        CASE
            WHEN line_id = header_line_id AND starts_with(line_text, chr(65279)) THEN line_text[2:]
            ELSE line_text
        END AS text
    FROM marked
    WHERE entity <> ''
)
SELECT
    *,
    CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') THEN [
        CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
    ] END AS fields
FROM texts
