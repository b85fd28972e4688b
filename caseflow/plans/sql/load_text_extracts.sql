-- uses: extract_cells, infer_bronze_types
WITH typed AS (
    SELECT
        fila,
        c.column_name,
        whole,
        CASE time_unit
            WHEN 'ns' THEN round(exact, -9)::HUGEINT // 1000000000
            WHEN 'us' THEN round(exact, -6)::HUGEINT // 1000000
            WHEN 'ms' THEN round(exact, -3)::HUGEINT // 1000
            WHEN 's' THEN round(exact)::HUGEINT
            WHEN 'days' THEN round(exact * 86400)::HUGEINT - 25569::HUGEINT * 86400
        END AS unix_seconds,
        CASE
            WHEN time_unit = 'text' THEN iso
            WHEN unix_seconds >= epoch(DATE '1678-01-01') AND unix_seconds < epoch(DATE '2262-01-01')
                THEN make_timestamp(unix_seconds::BIGINT * 1000000)
        END AS moment
    FROM extract_cells AS c
    JOIN infer_bronze_types AS t ON t.extract_id = c.extract_id AND t.column_name = upper(c.column_name)
),
by_row AS (
    SELECT fila, map(list(column_name), list(whole)) AS wholes, map(list(column_name), list(moment)) AS moments
    FROM typed
    GROUP BY fila
)
SELECT * EXCLUDE (codfuncionario, funcionario, tercero, wholes, moments) REPLACE (
    wholes['codtramite'] AS codtramite,
    wholes['codtarea'] AS codtarea,
    wholes['orden'] AS orden,
    wholes['aniodecide'] AS aniodecide,
    moments['iniciotramite'] AS iniciotramite,
    moments['terminatramite'] AS terminatramite,
    moments['iniciatarea'] AS iniciatarea,
    moments['finalizatarea'] AS finalizatarea,
    moments['fecharadicadosina'] AS fecharadicadosina,
    moments['fechadecide'] AS fechadecide,
    moments['fechaautoinicio'] AS fechaautoinicio
)
FROM extract_rows
JOIN by_row USING (fila)
