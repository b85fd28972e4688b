-- uses: group_stats
SELECT *
FROM group_stats
WHERE (SELECT count(*) = count(DISTINCT d_dia::DATE) FROM nonworking_days)
