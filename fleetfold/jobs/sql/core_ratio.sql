-- uses: reconcile_servers
SELECT
    list_row, inventory_row, guest_row, host_row, system_name, server_model, cores,
    CASE WHEN server_model ILIKE '%g7%' THEN 0.8
         WHEN server_model ILIKE '%gen9%' THEN 0.9
         ELSE 1 END::DOUBLE AS core_ratio,
    cores * core_ratio AS adjusted_cores
FROM reconcile_servers
