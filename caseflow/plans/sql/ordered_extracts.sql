-- The listed extracts that have rows, numbered from the oldest.
SELECT
    extract_id,
    cutoff_at,
    row_number() OVER oldest_first AS turn,
    lead(cutoff_at) OVER oldest_first AS next_cutoff_at
FROM extract_files
WHERE extract_id IN (SELECT extract_id FROM extract_rows)
WINDOW oldest_first AS (ORDER BY cutoff_at, extract_id)
