-- uses: task_marts
SELECT * EXCLUDE (extract_id) FROM task_marts WHERE extract_id IS NULL
