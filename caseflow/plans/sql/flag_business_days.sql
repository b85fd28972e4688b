WITH days_off AS (SELECT d_dia::DATE FROM nonworking_days)
SELECT
    fila,
    isodow(iniciatarea) <= 5 AND iniciatarea::DATE NOT IN (FROM days_off) AS es_habil_ini,
    isodow(finalizatarea) <= 5 AND finalizatarea::DATE NOT IN (FROM days_off) AS es_habil_fin,
    isodow(capped) <= 5 AND capped::DATE NOT IN (FROM days_off) AS es_habil_fin_hoy
FROM (SELECT *, least(finalizatarea, TIMESTAMP '2026-07-01 12:00:00') AS capped FROM permit_tasks)
