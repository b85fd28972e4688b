SELECT
    id_nolaboral,
    d_dia::DATE AS fecha_no_laborable,
    year_num AS anio,
    month_num AS mes,
    day_num AS dia,
    weekday_num AS dia_semana
FROM nonworking_days
