-- uses: uncoded_places
-- Every distinct text of the input tables in each of its cleaned forms.
WITH texts AS (
    SELECT unnest([
        tarea, procesotramite, procesotarea, clasificacionpermiso, estadotramite, estadotarea, estadosgc, agrupacion,
        grupo, funcionario
    ]) AS raw
    FROM permit_tasks
    UNION SELECT unnest([tarea, procesotarea, estadosgc, funcionario]) FROM extract_rows
    UNION SELECT signer_name FROM signers
    UNION SELECT place FROM uncoded_places
    UNION SELECT NULL
),
outer_trimmed AS (
    SELECT raw, nullif(regexp_replace(raw, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS trimmed FROM texts
)
SELECT
    raw,
    trimmed,
    CASE WHEN lower(trimmed) NOT IN ('nan', 'none', 'nat') THEN replace(trimmed, chr(160), ' ') ELSE '' END AS clean,
    regexp_replace(replace(clean, '–', '-'), '[\pZ\t-\r\x85]+', ' ', 'g') AS tidy,
    lower(trim(regexp_replace(strip_accents(tidy), ' +', ' ', 'g'), ' ')) AS folded,
    trim(regexp_replace(folded, '[^a-z0-9]+', ' ', 'g')) AS canonical,
    array_to_string(
        list_transform(
            regexp_extract_all(lower(trimmed), '[^\pZ\t-\r\x85/-]+|[\pZ\t-\r\x85/-]+'),
            lambda word, place: CASE
                WHEN place > 2
                    AND word IN ('a', 'al', 'de', 'del', 'el', 'en', 'la', 'las', 'los', 'o', 'para', 'por', 'u', 'y')
                    THEN word
                ELSE upper(word[1]) || word[2:]
            END
        ),
        ''
    ) AS title
FROM outer_trimmed
