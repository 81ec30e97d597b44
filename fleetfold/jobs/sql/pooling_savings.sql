-- uses: classify_servers, standard_targets
WITH pools AS (
    SELECT
        ['site_tier', 'site', 'tier', 'fleet'][grouping(data_center, app_tier) + 1] AS pooling,
        target, coalesce(sum(cores), 0) AS cores
    FROM classify_servers
    WHERE consolidate = 'Many' AND target != ''
    GROUP BY target, CUBE (data_center, app_tier)
)
SELECT
    pooling, target, count(*) AS pool_count,
    sum(ceil(cores / target_cores))::BIGINT AS machines,
    machines * max(target_cores) - sum(cores) AS idle_cores
FROM pools JOIN standard_targets USING (target)
GROUP BY pooling, target
