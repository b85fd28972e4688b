-- uses: case_cards
-- In a log whose ids and positions are all filled, only a date listed twice can stop the export.
SELECT *, n_tareas AS n_history
FROM case_cards
WHERE (SELECT count(*) = count(DISTINCT d_dia::DATE) FROM nonworking_days)
