-- uses: grouped_tasks, text_forms
WITH group_leaders AS (
    SELECT tramite_id, mapped_group
    FROM grouped_tasks
    WHERE trim(mapped_group) <> '' AND mapped_group <> 'Sin grupo'
    GROUP BY tramite_id, mapped_group
    QUALIFY rank() OVER (PARTITION BY tramite_id ORDER BY count(*) DESC) = 1
),
unit_leaders AS (
    SELECT tramite_id, title AS unit
    FROM grouped_tasks
    JOIN text_forms ON raw = estado_sgc AND title IS NOT NULL
    GROUP BY tramite_id, title
    QUALIFY row_number() OVER (PARTITION BY tramite_id ORDER BY count(*) DESC, min(step_no)) = 1
),
last_tasks AS (
    SELECT tramite_id, mapped_group AS last_group, title AS last_stage
    FROM grouped_tasks
    JOIN text_forms ON raw IS NOT DISTINCT FROM agrupacion_sgc
    QUALIFY step_no = max(step_no) OVER (PARTITION BY tramite_id)
)
SELECT
    tramite_id,
    CASE count(mapped_group) WHEN 0 THEN 'Sin grupo' WHEN 1 THEN min(mapped_group) ELSE last_group END AS grupo,
    coalesce(unit, last_stage) AS unidad
FROM last_tasks
LEFT JOIN group_leaders USING (tramite_id)
LEFT JOIN unit_leaders USING (tramite_id)
GROUP BY tramite_id, last_group, unit, last_stage
