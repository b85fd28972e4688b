-- uses: extract_cells
SELECT
    extract_id,
    upper(c.column_name) AS column_name,
    count(cell) AS n_filled,
    count(*) - count(cell) AS n_blank,
    CASE
        WHEN is_date THEN 'timestamp'
        WHEN count(cell) = 0 THEN 'string'
        WHEN count(whole) = count(cell) AND bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'integer'
        WHEN count(number) = count(cell) THEN 'float'
        WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS bronze_type,
    CASE
        WHEN NOT is_date OR count(cell) = 0 THEN NULL
        WHEN count(number) < count(cell) THEN 'text'
        WHEN max(abs(number)) > 1e17 THEN 'ns'
        WHEN max(abs(number)) > 1e14 THEN 'us'
        WHEN max(abs(number)) > 1e11 THEN 'ms'
        WHEN max(abs(number)) > 1e9 THEN 's'
        ELSE 'days'
    END AS time_unit
FROM extract_cells AS c
GROUP BY extract_id, c.column_name, is_date
