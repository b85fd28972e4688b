-- uses: text_forms
SELECT
    fila,
    CASE
        WHEN replace(lower(strip_accents(trimmed)), '_', ' ') NOT IN ('sin grupo', 'ninguno', 'na', 'n/a') THEN title
        ELSE 'Sin grupo'
    END AS grupo_label,
    coalesce(
        nullif(regexp_replace(grupo_label, '^[0-9]{4}[\pZ\t-\r\x85]*[-–][\pZ\t-\r\x85]*', ''), ''), grupo_label
    ) AS familia
FROM permit_tasks
JOIN text_forms ON raw IS NOT DISTINCT FROM grupo
