-- uses: case_mart, text_forms
WITH cases AS (
    SELECT coalesce(folded, '') AS clase, ceil(dias_habiles_sgc)::BIGINT AS day_no, fecha_decide IS NOT NULL AS decided
    FROM case_mart
    LEFT JOIN text_forms ON raw = clasificacion_permiso
    WHERE dias_habiles_sgc IS NOT NULL
),
members AS (
    SELECT false AS is_total, * FROM cases
    UNION ALL SELECT true, '*', day_no, decided FROM cases
),
counts AS (
    SELECT
        point.*,
        count(*) AS n_at_risk,
        count(*) FILTER (members.day_no = point.day_no AND decided) AS n_decided,
        count(*) FILTER (members.day_no = point.day_no AND NOT decided) AS n_undecided
    FROM (SELECT DISTINCT is_total, clase, day_no FROM members) AS point
    JOIN members ON members.is_total = point.is_total AND members.clase = point.clase AND members.day_no >= point.day_no
    GROUP BY point.is_total, point.clase, point.day_no
)
SELECT *, product(1 - n_decided / n_at_risk) OVER (PARTITION BY is_total, clase ORDER BY day_no) AS share_pending
FROM counts
