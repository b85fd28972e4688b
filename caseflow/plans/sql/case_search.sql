-- uses: case_cards
WITH fields AS (
    SELECT
        tramite_id,
        unnest(['tramite_id', 'municipio', 'clase', 'estado', 'grupo', 'unidad']) AS field,
        unnest([10, 4, 4, 2, 1, 1]) AS weight,
        lower(strip_accents(unnest([tramite_id::VARCHAR, municipio, clase, estado, grupo, unidad]))) AS plain,
        lat IS NOT NULL AS is_located
    FROM case_cards
)
SELECT DISTINCT term, tramite_id, field, weight, is_located
FROM (SELECT *, unnest(regexp_extract_all(plain, '[a-z0-9]+')) AS term FROM fields)
WHERE plain NOT IN ('nan', 'none', 'nat')
    AND term NOT IN ('a', 'al', 'de', 'del', 'el', 'en', 'la', 'las', 'los', 'o', 'para', 'por', 'u', 'y')
