-- uses: listed_rows
WITH servers AS (
    SELECT
        row_id, coalesce(lower(trim(app_tier, ' ')), '') AS app_tier, cores, ram_gb,
        if(cores > 0 AND ram_gb > 0, ram_gb / cores, NULL) AS gb_per_core
    FROM listed_rows
),
tiers AS (SELECT app_tier, quantile_disc(gb_per_core, 0.5) AS tier_median FROM servers GROUP BY ALL)
SELECT
    row_id, app_tier, gb_per_core, tier_median,
    CASE WHEN cores <= 0 OR ram_gb <= 0 THEN 'not_positive'
         WHEN gb_per_core > 16 * tier_median THEN 'high'
         WHEN gb_per_core < tier_median / 16 THEN 'low' END AS reason
FROM servers JOIN tiers USING (app_tier)
WHERE reason IS NOT NULL
