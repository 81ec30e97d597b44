-- uses: reconcile_servers, offered_targets
SELECT
    list_row, inventory_row, guest_row, host_row, target_name,
    target_cores - cores AS spare_cores, target_memory_gb - ram_gb AS spare_ram_gb
FROM reconcile_servers
LEFT JOIN (FROM offered_targets WHERE target_cores > 0 AND target_memory_gb > 0)
    ON cores <= target_cores AND ram_gb <= target_memory_gb
QUALIFY row_number() OVER (
    PARTITION BY list_row, inventory_row, guest_row, host_row
    ORDER BY target_cores, target_memory_gb, target_id
) = 1
