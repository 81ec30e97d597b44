-- uses: classify_servers, standard_targets
WITH at_peak AS (
    SELECT
        data_center, app_tier, consolidate,
        if(max_cores_used > 0, max_cores_used, cores) AS peak_cores,
        if(max_ram_used_gb > 0, max_ram_used_gb, ram_gb) AS peak_gb,
        CASE WHEN peak_cores > 96 THEN 'Oversize'
             WHEN consolidate = 'One' OR peak_gb > 1536 THEN 'DL580-10-high'
             WHEN peak_cores > 48 AND peak_gb <= 1536 THEN 'DL580-10-low'
             WHEN peak_cores <= 48 AND peak_gb <= 768 THEN 'DL360-10-low'
             WHEN peak_cores <= 48 AND peak_gb < 1536 THEN 'DL360-10-high'
             ELSE '' END AS target
    FROM classify_servers
)
SELECT
    data_center, app_tier, consolidate, target,
    coalesce(sum(peak_cores), 0) AS cores,
    count(*) AS server_count,
    if(consolidate = 'One', count(*), ceil(cores / max(target_cores)))::BIGINT AS consolidated_count
FROM at_peak JOIN standard_targets USING (target)
GROUP BY data_center, app_tier, consolidate, target
