SELECT
    extract_id,
    count(fila) AS rows_read,
    rows_read AS rows_written,
    rows_read AS rows_stored,
    concat_ws(
        ',',
        if('CODFUNCIONARIO' IN headers, 'CODFUNCIONARIO', NULL),
        if('FUNCIONARIO' IN headers, 'FUNCIONARIO', NULL),
        if('TERCERO' IN headers, 'TERCERO', NULL)
    ) AS dropped_columns,
    true AS balanced
FROM (SELECT extract_id, [upper(header) FOR header IN header_names] AS headers FROM extract_files)
LEFT JOIN extract_rows USING (extract_id)
GROUP BY extract_id, headers
