SELECT
    target_id, target_name,
    if(isnan(target_cores), NULL, target_cores) AS target_cores,
    if(isnan(target_memory_gb), NULL, target_memory_gb) AS target_memory_gb
FROM scenario_targets
QUALIFY row_number() OVER (PARTITION BY target_name ORDER BY target_id) = 1
