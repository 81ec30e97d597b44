-- uses: distinct_edits
SELECT edit_id AS row_id, system_name, data_center, app_tier, purpose, cores, ram_gb
FROM distinct_edits
WHERE edit_kind != 'delete'
UNION ALL BY NAME
FROM server_list WHERE false
