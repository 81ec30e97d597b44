-- uses: consolidation_plan
SELECT
    data_center, app_tier, consolidate, target, ram_gb, consolidated_count,
    if(
        consolidate = 'One',
        consolidated_count,
        greatest(consolidated_count, ceil(ram_gb / target_memory_gb)::BIGINT)
    ) AS machines,
    machines - consolidated_count AS extra_machines
FROM (
    SELECT data_center, app_tier, consolidate, target, coalesce(sum(ram_gb), 0) AS ram_gb
    FROM classify_servers
    GROUP BY ALL
)
NATURAL JOIN consolidation_plan
NATURAL JOIN standard_targets
