-- uses: uncoded_places, text_forms
-- The label of every typed municipality.
SELECT
    municipio,
    CASE
        WHEN place = '' THEN 'Sin municipio'
        WHEN plain LIKE '%fuera%' AND plain LIKE '%metropolitana%' THEN 'Fuera del Área Metropolitana'
        WHEN replace(plain, ' ', '') IN ('-', '.', '-.', '-.-') THEN 'Sin municipio'
        ELSE coalesce(place_label, title)
    END AS label
FROM (SELECT *, lower(strip_accents(place)) AS plain FROM uncoded_places)
JOIN text_forms ON raw = place
LEFT JOIN place_names ON name_key = plain
