-- uses: staged_logs
SELECT * EXCLUDE (extract_id) FROM staged_logs WHERE extract_id IS NULL
