-- uses: consolidation_plan
SELECT
    data_center, app_tier, consolidate, target, tenths / 10 AS adjusted_cores, consolidated_count,
    if(consolidate = 'One', consolidated_count, ceil(tenths / (10 * target_cores))::BIGINT)
        AS adjusted_count
FROM (
    SELECT data_center, app_tier, consolidate, target, coalesce(sum(
        cores * CASE WHEN server_model ILIKE '%g7%' THEN 8
                     WHEN server_model ILIKE '%gen9%' THEN 9
                     ELSE 10 END
    ), 0) AS tenths
    FROM classify_servers
    GROUP BY ALL
)
NATURAL JOIN consolidation_plan
NATURAL JOIN standard_targets
