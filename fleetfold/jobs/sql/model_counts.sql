-- uses: reconcile_servers
SELECT server_model, count(system_name) AS server_count, false AS is_total
FROM reconcile_servers
GROUP BY server_model
UNION ALL
SELECT 'Total', count(system_name), true FROM reconcile_servers
