-- uses: consolidation_plan, stream_consolidation_plan
SELECT
    data_center, app_tier, consolidate, target,
    coalesce(o.server_count, 0) AS old_servers, coalesce(n.server_count, 0) AS new_servers,
    coalesce(o.cores, 0) AS old_cores, coalesce(n.cores, 0) AS new_cores,
    if(target = '', NULL, coalesce(o.consolidated_count, 0)) AS old_machines,
    if(target = '', NULL, coalesce(n.consolidated_count, 0)) AS new_machines,
    new_machines - old_machines AS machine_change
FROM consolidation_plan AS o
FULL JOIN stream_consolidation_plan AS n USING (data_center, app_tier, consolidate, target)
WHERE old_servers != new_servers OR old_cores != new_cores
