-- uses: case_mart, place_labels
-- The case mart with its municipalities labelled.
SELECT c.* REPLACE (label AS municipio)
FROM case_mart AS c
JOIN place_labels AS p ON p.municipio IS NOT DISTINCT FROM c.municipio
