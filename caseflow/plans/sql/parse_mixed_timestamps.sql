-- uses: extract_cells
WITH parsed AS (
    SELECT
        fila,
        column_name,
        CASE
            WHEN iso IS NOT NULL THEN iso
            WHEN number BETWEEN 1 AND 100000 THEN TIMESTAMP '1899-12-30' + to_seconds(round(exact * 86400)::BIGINT)
            WHEN number > 1e15 AND round(exact, -9) < epoch(DATE '10000-01-01') * 1e9
                THEN make_timestamp((round(exact, -9)::HUGEINT // 1000)::BIGINT)
        END AS moment
    FROM extract_cells
    WHERE is_date
)
SELECT
    fila,
    max(moment) FILTER (column_name = 'iniciotramite') AS fecha_inicio_tramite,
    max(moment) FILTER (column_name = 'terminatramite') AS fecha_fin_tramite,
    max(moment) FILTER (column_name = 'iniciatarea') AS fecha_inicia_tarea,
    max(moment) FILTER (column_name = 'finalizatarea') AS fecha_finaliza_tarea,
    max(moment) FILTER (column_name = 'fechadecide') AS fecha_decide,
    max(moment) FILTER (column_name = 'fechaautoinicio') AS fecha_auto_inicio
FROM parsed
GROUP BY fila
