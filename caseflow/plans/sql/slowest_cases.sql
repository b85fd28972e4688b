-- uses: labelled_cases, task_mart
WITH longest AS (
    SELECT tramite_id, fila AS longest_fila, horas_habiles AS longest_hours
    FROM task_mart
    WHERE contar_dias_habiles = 'SI' AND horas_habiles IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tramite_id ORDER BY horas_habiles DESC, fila) = 1
)
SELECT
    tramite_id,
    municipio,
    row_number() OVER (PARTITION BY municipio ORDER BY dias_habiles_sgc DESC, tramite_id)::INT AS rank_no,
    dias_habiles_sgc,
    n_tareas_sgc,
    longest_fila,
    longest_hours
FROM labelled_cases
JOIN longest USING (tramite_id)
QUALIFY rank_no <= 10
