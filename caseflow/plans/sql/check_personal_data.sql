-- uses: text_forms
WITH people AS (
    SELECT DISTINCT canonical AS person
    FROM text_forms
    WHERE canonical LIKE '% %' AND raw IN (SELECT funcionario FROM permit_tasks UNION SELECT signer_name FROM signers)
),
mentions AS (
    SELECT raw, count(*)::INT AS n_names
    FROM text_forms
    JOIN people ON contains(' ' || canonical || ' ', ' ' || person || ' ')
    GROUP BY raw
)
SELECT fila, codtramite AS tramite_id, n_names
FROM permit_tasks
JOIN mentions ON raw = tarea
