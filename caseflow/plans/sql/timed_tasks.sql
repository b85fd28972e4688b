-- uses: task_mart
SELECT * EXCLUDE (orden_inicio_conteo, contar_dias_habiles, anio_inicio, mes_inicio) FROM task_mart
