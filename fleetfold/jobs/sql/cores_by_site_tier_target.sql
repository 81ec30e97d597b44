-- uses: classify_servers
SELECT data_center, app_tier, target, coalesce(sum(cores), 0) AS cores
FROM classify_servers
GROUP BY ALL
