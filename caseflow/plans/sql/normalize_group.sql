-- uses: unit_groups
SELECT fila, work_group
FROM permit_tasks
JOIN unit_groups ON raw IS NOT DISTINCT FROM estadosgc
