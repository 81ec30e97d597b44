-- uses: classify_servers
SELECT
    data_center, app_tier, consolidate, target,
    coalesce(sum(cores), 0) AS cores, count(*) AS server_count, false AS is_total
FROM classify_servers
GROUP BY ALL
UNION ALL
SELECT 'Total', '', '', '', sum(cores), count(cores), true
FROM classify_servers
HAVING count(cores) > 0
