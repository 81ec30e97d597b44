-- uses: classify_servers
WITH sized AS (FROM classify_servers WHERE cores IS NOT NULL AND ram_gb IS NOT NULL)
SELECT 'servers' AS report, count(*) AS row_count, count(*) AS servers_counted
FROM classify_servers
UNION ALL SELECT 'targets', 6, NULL
UNION ALL SELECT 'rules', 6, NULL
UNION ALL SELECT 'target_counts', count(DISTINCT target) + 1, count(*) FROM classify_servers
UNION ALL
SELECT 'consolidation_plan', count(DISTINCT (data_center, app_tier, consolidate, target)), count(*)
FROM classify_servers
UNION ALL
SELECT 'crosstab_purpose_size', count(DISTINCT (purpose, cores, ram_gb)) + sign(count(*)), count(*)
FROM sized
UNION ALL
SELECT 'crosstab_tier_purpose', count(DISTINCT (app_tier, purpose)) + 1, count(*)
FROM classify_servers
UNION ALL SELECT 'crosstab_tier', count(DISTINCT app_tier) + 1, count(*) FROM classify_servers
UNION ALL
SELECT 'crosstab_model', count(DISTINCT server_model_alt) + 1, count(*) FROM classify_servers
