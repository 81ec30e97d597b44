-- uses: classify_servers
SELECT
    list_row, inventory_row, guest_row, host_row, data_center, system_name, app_tier, purpose,
    cores, ram_gb, consolidate, rules, target, remarks
FROM classify_servers
