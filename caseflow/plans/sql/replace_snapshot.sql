-- uses: load_text_extracts
WITH loads AS (
    SELECT
        extract_id AS seen_extract_id,
        count(*) AS n_rows,
        count(DISTINCT codtramite) AS n_cases,
        min(fila) AS first_fila,
        max(fila) AS last_fila
    FROM load_text_extracts
    GROUP BY extract_id
),
turns AS (
    SELECT extract_id, lag(extract_id) OVER (ORDER BY arrived_at, extract_id) AS previous_id
    FROM extract_files
    WHERE extract_id IN (SELECT seen_extract_id FROM loads)
),
readers AS (
    SELECT extract_id, unnest(['after_stop', 'held']) AS reader_name, previous_id AS seen_extract_id FROM turns
    UNION ALL SELECT extract_id, 'after_switch', extract_id FROM turns
)
SELECT readers.*, coalesce(n_rows, 0) AS n_rows, coalesce(n_cases, 0) AS n_cases, first_fila, last_fila
FROM readers
LEFT JOIN loads ON loads.seen_extract_id = readers.seen_extract_id
