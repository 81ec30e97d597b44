-- uses: listed_rows, merge_inventories
WITH patched AS (
    SELECT
        row_id AS list_row, inventory_row, guest_row, host_row,
        system_name, data_center, app_tier, purpose,
        coalesce(cores, cpu, num_cores) AS cores,
        coalesce(ram_gb, memory_gb, installed_ram_gb) AS ram_gb,
        coalesce(cpu_speed, cpu_model_alt) AS speed,
        cpu_model_alt, server_model_alt,
        coalesce(l.environment, m.environment, environment_dup) AS environment,
        coalesce(l.os, m.os) AS os,
        coalesce(l.serial_number, m.serial_number) AS serial_number,
        target_data_center, created_at,
        coalesce(server_model, hardware_model) AS server_model,
        m.* EXCLUDE (
            inventory_row, guest_row, host_row, hostname, server_model, environment, os,
            serial_number
        )
    FROM listed_rows AS l
    LEFT JOIN merge_inventories AS m ON system_name = hostname
),
cleaned AS (
    SELECT
        list_row, inventory_row, guest_row, host_row, cores, ram_gb, created_at, num_cores,
        installed_ram_gb, specint, max_cores_used, max_ram_used_gb, added_at, cpu, memory_gb,
        CASE WHEN speed IN ('2.40GHz', 'Intel(R) Xeon(R) CPU E7- 4870  @ 2.40GHz') THEN 2400
             WHEN speed = '2.50GHz' THEN 2500
             WHEN speed = '2.13GHz' THEN 2130
             WHEN regexp_full_match(speed, '[0-9]{1,9}(\.[0-9]+)?')
             THEN split_part(speed, '.', 1)::BIGINT END AS cpu_mhz,
        list_transform(
            [coalesce(COLUMNS([
                'system_name', 'data_center', 'app_tier', 'purpose', 'cpu_model_alt',
                'server_model_alt', 'environment', 'os', 'serial_number', 'target_data_center',
                'server_model', 'cpu_model', 'hardware_abstraction', 'eosl', 'remarks',
                'environment_dup', 'os_dup', 'parent_host', 'hardware_model', 'cluster_name'
            ]), '')],
            lambda cell: upper(cell[1]) || lower(cell[2:])
        )[1]
    FROM patched
)
SELECT
    list_row, inventory_row, guest_row, host_row, system_name, data_center, app_tier, purpose,
    cores, ram_gb, cpu_mhz, cpu_model_alt, server_model_alt, environment, os, serial_number,
    target_data_center, created_at, server_model, cpu_model, hardware_abstraction, num_cores,
    installed_ram_gb, specint, max_cores_used, max_ram_used_gb, eosl, added_at, remarks, cpu,
    memory_gb, environment_dup, os_dup, parent_host, hardware_model, cluster_name,
    if(purpose LIKE '%Customer%' OR purpose LIKE '%drm%', 'One', 'Many') AS consolidate
FROM cleaned
