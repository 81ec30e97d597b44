-- uses: scenario_assignments, offered_targets
WITH pools AS (
    SELECT
        scenario, target_name, data_center, app_tier, consolidate,
        count(*) AS servers, coalesce(sum(cores), 0) AS cores
    FROM scenario_assignments
    GROUP BY ALL
)
SELECT
    scenario, target_name, sum(servers)::BIGINT AS server_count, sum(cores) AS cores,
    (
        sum(if(consolidate = 'One', servers, ceil(cores / target_cores)))
        FILTER (target_name != '' AND target_cores > 0)
    )::BIGINT AS machines
FROM pools LEFT JOIN offered_targets USING (target_name)
GROUP BY ALL
