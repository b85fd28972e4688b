-- uses: grouped_tasks
WITH tasks AS (
    SELECT
        tramite_id,
        if(counted, coalesce(horas_habiles, 0), 0) AS spent,
        list_position(
            [
                'Atención al ciudadano', 'Atención al usuario', 'Gestión Jurídica - Ambiental',
                'Gestión Control - Ambiental', 'Gestión documental', 'Usuario', 'Sin grupo', mapped_group
            ],
            mapped_group
        ) AS slot
    FROM grouped_tasks
)
SELECT
    tramite_id,
    sum(if(slot = 1, spent, 0))::DECIMAL(18, 4) AS h_ciudadano,
    sum(if(slot = 2, spent, 0))::DECIMAL(18, 4) AS h_atencion_usuario,
    sum(if(slot = 3, spent, 0))::DECIMAL(18, 4) AS h_juridica,
    sum(if(slot = 4, spent, 0))::DECIMAL(18, 4) AS h_control,
    sum(if(slot = 5, spent, 0))::DECIMAL(18, 4) AS h_documental,
    sum(if(slot = 6, spent, 0))::DECIMAL(18, 4) AS h_usuario,
    sum(if(slot = 7, spent, 0))::DECIMAL(18, 4) AS h_sin_grupo,
    sum(if(slot = 8, spent, 0))::DECIMAL(18, 4) AS h_otros
FROM tasks
GROUP BY tramite_id
