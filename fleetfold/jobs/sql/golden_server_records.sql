-- uses: host_records
WITH usable AS (
    SELECT
        short_name, table_name, row_id,
        list_position(['server_list', 'vm_hosts', 'vm_servers', 'inventory'], table_name) AS trust,
        nullif(lower(trim(COLUMNS(['data_center', 'app_tier', 'environment', 'os']), ' ')), ''),
        if(cores > 0, cores, NULL) AS cores, if(ram_gb > 0, ram_gb, NULL) AS ram_gb
    FROM host_records
    WHERE short_name IS NOT NULL AND table_name != 'prod_master'
)
SELECT
    short_name,
    any_value(
        COLUMNS(* EXCLUDE (short_name, table_name, row_id, trust)) ORDER BY trust, row_id DESC
    ),
    count(*) AS record_count
FROM usable
GROUP BY short_name
HAVING bool_or(table_name = 'server_list')
