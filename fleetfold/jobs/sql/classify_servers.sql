-- uses: reconcile_servers
WITH tested AS (
    SELECT *, list_filter([
        if(ram_gb <= 768 AND cores <= 48, 0, NULL),
        if(ram_gb > 768 AND ram_gb < 1536 AND cores <= 48, 1, NULL),
        if(cores > 48 AND ram_gb <= 1536, 2, NULL),
        if(ram_gb > 1536, 3, NULL),
        if(consolidate = 'One', 4, NULL),
        if(cores > 96, 5, NULL)
    ], lambda rule_no: rule_no IS NOT NULL) AS matched
    FROM reconcile_servers
)
SELECT
    list_row, inventory_row, guest_row, host_row,
    regexp_replace(COLUMNS(['system_name', 'data_center', 'app_tier', 'purpose']), ', $', ''),
    cores, ram_gb, cpu_mhz,
    regexp_replace(COLUMNS([
        'cpu_model_alt', 'server_model_alt', 'environment', 'os', 'serial_number',
        'target_data_center'
    ]), ', $', ''),
    created_at,
    regexp_replace(COLUMNS(['server_model', 'cpu_model', 'hardware_abstraction']), ', $', ''),
    num_cores, installed_ram_gb, specint, max_cores_used, max_ram_used_gb,
    regexp_replace(eosl, ', $', '') AS eosl,
    added_at,
    regexp_replace(remarks, ', $', '') AS remarks,
    cpu, memory_gb,
    regexp_replace(COLUMNS([
        'environment_dup', 'os_dup', 'parent_host', 'hardware_model', 'cluster_name'
    ]), ', $', ''),
    consolidate,
    coalesce(array_to_string(matched, ', '), '') AS rules,
    coalesce([
        'DL360-10-low', 'DL360-10-high', 'DL580-10-low', 'DL580-10-high', 'DL580-10-high',
        'Oversize'
    ][list_max(matched) + 1], '') AS target
FROM tested
