-- uses: classify_servers, standard_targets
WITH moved AS (
    SELECT
        if(trim(target_data_center, ' ') = '', data_center, target_data_center) AS site,
        nullif(data_center, site) AS origin, app_tier, consolidate, target, cores
    FROM classify_servers
)
SELECT
    site AS data_center, app_tier, consolidate, target,
    coalesce(sum(cores), 0) AS cores,
    count(*) AS server_count,
    if(consolidate = 'One', count(*), ceil(coalesce(sum(cores), 0) / max(target_cores)))::BIGINT
        AS consolidated_count,
    count(origin) AS moved_count,
    count(DISTINCT origin) AS origin_count
FROM moved JOIN standard_targets USING (target)
GROUP BY site, app_tier, consolidate, target
