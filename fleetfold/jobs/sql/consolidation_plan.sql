-- uses: classify_servers, standard_targets
SELECT
    data_center, app_tier, consolidate, target,
    coalesce(sum(cores), 0) AS cores,
    count(*) AS server_count,
    if(consolidate = 'One', count(*), ceil(coalesce(sum(cores), 0) / max(target_cores)))::BIGINT
        AS consolidated_count
FROM classify_servers JOIN standard_targets USING (target)
GROUP BY data_center, app_tier, consolidate, target
