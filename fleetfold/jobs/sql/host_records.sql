-- uses: listed_rows, inventory_rows, guest_rows, host_rows
SELECT *, nullif(lower(trim(split_part(hostname, '.', 1), ' ')), '') AS short_name
FROM (
    SELECT
        'server_list' AS table_name, row_id, system_name AS hostname, data_center, app_tier,
        environment, os, serial_number, cores, ram_gb
    FROM listed_rows
    UNION ALL BY NAME
    SELECT
        'inventory' AS table_name, row_id, if(hostname__type = 'text', hostname, NULL) AS hostname,
        environment, os, serial_number, num_cores AS cores, installed_ram_gb AS ram_gb
    FROM inventory_rows
    UNION ALL BY NAME
    SELECT
        'vm_servers' AS table_name, row_id, hostname, environment, os,
        cpu AS cores, memory_gb AS ram_gb
    FROM guest_rows
    UNION ALL BY NAME
    SELECT 'vm_hosts' AS table_name, row_id, hostname, cpu AS cores, memory_gb AS ram_gb
    FROM host_rows
    UNION ALL BY NAME
    SELECT
        'prod_master' AS table_name, row_id, if(hostname__type = 'text', hostname, NULL) AS hostname
    FROM prod_master
)
