SELECT check_name, key_text, count(*) AS n_rows
FROM (
    SELECT 'case_order', codtramite || '|' || orden FROM permit_tasks
    UNION ALL SELECT 'case_order_task', codtramite || '|' || orden || '|' || codtarea FROM permit_tasks
    UNION ALL SELECT 'calendar_id', id_nolaboral::VARCHAR FROM nonworking_days
    UNION ALL SELECT 'calendar_date', strftime(d_dia, '%Y-%m-%d') FROM nonworking_days
) AS keyed (check_name, key_text)
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING n_rows > 1
