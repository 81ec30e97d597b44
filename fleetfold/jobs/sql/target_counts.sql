-- uses: classify_servers
SELECT target, count(*) AS server_count, false AS is_total FROM classify_servers GROUP BY target
UNION ALL
SELECT 'Total', count(*), true FROM classify_servers
