-- uses: grouped_tasks, case_mart
WITH tasks AS (
    SELECT
        mapped_group AS g,
        tramite_id,
        tramite_id IN (SELECT tramite_id FROM case_mart WHERE latitud IS NOT NULL) AS located,
        horas_habiles,
        dias_habiles,
        if(counted, horas_habiles, NULL) AS counted_hours,
        if(counted, dias_habiles, NULL) AS counted_days
    FROM grouped_tasks
)
SELECT
    g,
    row_number() OVER (ORDER BY count(DISTINCT tramite_id) DESC, g)::INT AS rank_no,
    count(*) AS nt,
    count(DISTINCT tramite_id) AS ntr,
    count(DISTINCT tramite_id) FILTER (located) AS gps,
    ((sum(horas_habiles * 10000)::HUGEINT // count(horas_habiles) + 50) // 100 * 0.01)::DECIMAL(18, 2) AS ah,
    ((sum(dias_habiles * 10000)::HUGEINT // count(dias_habiles) + 50) // 100 * 0.01)::DECIMAL(18, 2) AS ad,
    ((sum(counted_hours * 10000)::HUGEINT // count(counted_hours) + 50) // 100 * 0.01)::DECIMAL(18, 2) AS ahs,
    ((sum(counted_days * 10000)::HUGEINT // count(counted_days) + 50) // 100 * 0.01)::DECIMAL(18, 2) AS ads
FROM tasks
GROUP BY g
