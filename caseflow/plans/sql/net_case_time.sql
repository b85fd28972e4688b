-- uses: task_mart
-- A case's timeline is cut at every start and end. Each slice counts as often as tasks run in it.
WITH intervals AS (
    SELECT
        tramite_id,
        date_trunc('second', fecha_inicia_tarea) AS opens,
        date_trunc('second', fecha_finaliza_tarea) AS closes
    FROM task_mart
    WHERE contar_dias_habiles = 'SI' AND closes > opens
),
slices AS (
    SELECT tramite_id, moment, lead(moment) OVER timeline AS next_moment, sum(sum(change)) OVER timeline AS running
    FROM (SELECT tramite_id, unnest([opens, closes]) AS moment, unnest([1, -1]) AS change FROM intervals)
    GROUP BY tramite_id, moment
    WINDOW timeline AS (PARTITION BY tramite_id ORDER BY moment)
),
slice_days AS (
    SELECT
        tramite_id,
        running,
        greatest(0, epoch(
            least(next_moment, midnight + INTERVAL '17:30:00') - greatest(moment, midnight + INTERVAL '07:30:00')
        ))::BIGINT AS worked
    FROM (SELECT *, unnest(generate_series(moment::DATE, next_moment::DATE, INTERVAL 1 DAY)) AS midnight FROM slices)
    WHERE isodow(midnight) <= 5 AND midnight::DATE NOT IN (SELECT d_dia::DATE FROM nonworking_days)
)
SELECT
    tramite_id,
    (SELECT count(*) FROM intervals AS i WHERE i.tramite_id = c.tramite_id) AS n_intervals,
    coalesce(sum(worked * running), 0)::BIGINT AS gross_seconds,
    coalesce(sum(worked) FILTER (running > 0), 0)::BIGINT AS net_seconds,
    coalesce(sum(worked) FILTER (running = 0), 0)::BIGINT AS idle_seconds
FROM (SELECT DISTINCT tramite_id FROM task_mart) AS c
LEFT JOIN slice_days USING (tramite_id)
GROUP BY c.tramite_id
