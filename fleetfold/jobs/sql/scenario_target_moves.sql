-- uses: scenario_assignments, offered_targets
SELECT
    scenario, target, target_name, count(*) AS server_count,
    count(*) FILTER (cores > target_cores OR ram_gb > target_memory_gb) AS misfit_count
FROM scenario_assignments LEFT JOIN offered_targets USING (target_name)
GROUP BY ALL
