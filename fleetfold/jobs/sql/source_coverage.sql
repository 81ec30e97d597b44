-- uses: host_records
SELECT COLUMNS('^in_'), count(*) AS name_count, sum(n)::BIGINT AS row_count
FROM (
    SELECT
        bool_or(table_name = 'server_list') AS in_server_list,
        bool_or(table_name = 'inventory') AS in_inventory,
        bool_or(table_name = 'vm_servers') AS in_vm_servers,
        bool_or(table_name = 'vm_hosts') AS in_vm_hosts,
        bool_or(table_name = 'prod_master') AS in_prod_master,
        count(*) AS n
    FROM host_records
    WHERE short_name IS NOT NULL
    GROUP BY short_name
)
GROUP BY ALL
