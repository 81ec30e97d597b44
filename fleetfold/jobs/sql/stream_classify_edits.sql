-- uses: edits_as_listed_rows as listed_rows, classify_servers
SELECT
    edit_id, inventory_row, guest_row, host_row, row_id, system_name, data_center, app_tier,
    purpose, cores, ram_gb, consolidate, rules, target
FROM classify_servers
JOIN (SELECT DISTINCT edit_id, row_id FROM server_edits) ON list_row = edit_id
