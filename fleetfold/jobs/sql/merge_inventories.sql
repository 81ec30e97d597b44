-- uses: inventory_rows, combine_vm_sheets
SELECT
    i.row_id AS inventory_row, guest_row, host_row,
    lower(coalesce(i.hostname, v.hostname)) AS hostname,
    server_model, cpu_model,
    CASE WHEN hardware_abstraction IS DISTINCT FROM '' THEN hardware_abstraction
         WHEN server_model = 'Vmware virtual platform' THEN 'Vmguest'
         ELSE 'Bare-metal' END AS hardware_abstraction,
    num_cores, installed_ram_gb, specint, i.environment, i.os, serial_number,
    max_cores_used, max_ram_used_gb, eosl, added_at, remarks, cpu, memory_gb,
    v.environment AS environment_dup, v.os AS os_dup, parent_host, hardware_model, cluster_name
FROM (FROM inventory_rows WHERE hostname IS NOT NULL AND hostname__type = 'text') AS i
FULL JOIN combine_vm_sheets AS v ON i.hostname = v.hostname
