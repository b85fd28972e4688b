-- uses: task_mart
SELECT column_name, bad_value, count(*) AS n_rows, min(fila) AS first_fila
FROM task_mart
UNPIVOT (bad_value FOR column_name IN (contar_dias_habiles, estado_tarea, estado_tramite))
WHERE CASE column_name
    WHEN 'contar_dias_habiles' THEN bad_value NOT IN ('SI', 'NO')
    WHEN 'estado_tarea' THEN bad_value NOT IN ('Pendiente', 'Terminada', 'Devuelta')
    ELSE bad_value NOT IN ('En curso', 'Terminado', 'Suspendido', 'Anulado')
END
GROUP BY ALL
