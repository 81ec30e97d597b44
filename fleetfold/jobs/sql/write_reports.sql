SELECT 'server_list' AS report, count(*) AS row_count FROM server_list
UNION ALL SELECT 'inventory', count(*) FROM inventory
UNION ALL SELECT 'vm_servers', count(*) FROM vm_servers
UNION ALL SELECT 'vm_hosts', count(*) FROM vm_hosts
