-- Every non-personal cell of the extracts, read as a number and as ISO text.
SELECT
    fila,
    extract_id,
    column_name,
    raw_value,
    column_name IN (
        'iniciotramite', 'terminatramite', 'iniciatarea', 'finalizatarea', 'fecharadicadosina', 'fechadecide',
        'fechaautoinicio'
    ) AS is_date,
    nullif(trim(raw_value, ' '), '') AS cell,
    CASE
        WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(cell AS DOUBLE))
            THEN try_cast(cell AS DOUBLE)
    END AS number,
    CASE WHEN number IS NOT NULL THEN try_cast(cell AS DECIMAL(33, 12)) END AS exact,
    CASE WHEN exact = floor(exact) THEN try_cast(exact AS BIGINT) END AS whole,
    CASE
        WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:[0-5]\d(\.\d{1,6})?)?)?')
            THEN try_cast(cell AS TIMESTAMP)
    END AS iso
FROM (SELECT * EXCLUDE (codfuncionario, funcionario, tercero) FROM extract_rows)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (fila, extract_id))))
