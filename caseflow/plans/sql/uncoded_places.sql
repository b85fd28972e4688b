-- Every typed municipality without its outer white space and leading code.
SELECT DISTINCT
    municipio,
    regexp_replace(
        regexp_replace(coalesce(municipio, ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'),
        '^[Mm][0-9]+[\pZ\t-\r\x85]*[-–—:][\pZ\t-\r\x85]*',
        ''
    ) AS place
FROM permit_tasks
