-- uses: classify_servers, standard_targets
SELECT
    list_row, inventory_row, guest_row, host_row, system_name, target,
    cores / target_cores AS core_fraction, ram_gb / target_memory_gb AS memory_fraction
FROM classify_servers JOIN standard_targets USING (target)
