SELECT * REPLACE (d_dia::DATE AS d_dia) FROM nonworking_days
