-- uses: classify_servers
SELECT
    row_number() OVER (
        ORDER BY typed.system_name NULLS LAST, list_row, inventory_row NULLS LAST,
            guest_row NULLS LAST, host_row NULLS LAST
    ) - 1 AS ordinal,
    list_row, s.system_name, app_tier, cpu_mhz, data_center, environment, hardware_model,
    memory_gb, cores, ram_gb, server_model, purpose, consolidate, rules, target
FROM classify_servers AS s
JOIN (SELECT row_id, system_name FROM server_list) AS typed ON list_row = row_id
