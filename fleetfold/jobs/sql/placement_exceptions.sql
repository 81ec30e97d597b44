-- uses: classify_servers, standard_targets
SELECT
    list_row, inventory_row, guest_row, host_row, system_name, target, cores, ram_gb,
    CASE WHEN target = '' THEN if(cores IS NULL OR ram_gb IS NULL, 'missing_size', 'rule_gap')
         WHEN cores > target_cores THEN if(ram_gb > target_memory_gb, 'both', 'cores')
         WHEN ram_gb > target_memory_gb THEN 'memory' END AS reason,
    greatest(cores, target_cores) - target_cores AS excess_cores,
    greatest(ram_gb, target_memory_gb) - target_memory_gb AS excess_ram_gb
FROM classify_servers JOIN standard_targets USING (target)
WHERE reason IS NOT NULL
