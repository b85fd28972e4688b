-- uses: classified_tasks
SELECT fila, grupo_sgc, decided_by FROM classified_tasks
