-- uses: classify_servers
WITH profiles AS MATERIALIZED (
    SELECT *, row_number() OVER () AS profile
    FROM (SELECT DISTINCT app_tier, environment, consolidate, cores, ram_gb FROM classify_servers)
),
comparisons AS (
    SELECT rule_id, scenario, target_name, unnest(regexp_extract(
        part, '^(\w+) (<=|>=|<|>|=) (-?[0-9]+(?:\.[0-9]+)?|''[^'']*'')$', ['field', 'test', 'value']
    ))
    FROM (SELECT *, unnest(string_split(predicate, ' AND ')) AS part FROM scenario_rules)
),
holding AS (
    SELECT profile, scenario, rule_id, target_name
    FROM profiles, comparisons
    GROUP BY ALL
    HAVING bool_and(coalesce(
        CASE WHEN field IN ('cores', 'ram_gb')
             THEN contains(test, ['<', '=', '>'][
                 sign(if(field = 'cores', cores, ram_gb) - try_cast(value AS DOUBLE))::INTEGER + 2
             ])
             ELSE test = '=' AND value = '''' || CASE field WHEN 'app_tier' THEN app_tier
                 WHEN 'environment' THEN environment WHEN 'consolidate' THEN consolidate END || ''''
        END,
        false
    ))
),
verdicts AS (
    SELECT profile, scenario, arg_max(target_name, rule_id) AS target_name FROM holding GROUP BY ALL
)
SELECT
    scenario, coalesce(target_name, '') AS target_name,
    data_center, s.app_tier, s.consolidate, target, s.cores, s.ram_gb
FROM classify_servers AS s
JOIN profiles AS p
    ON s.app_tier = p.app_tier AND s.environment = p.environment AND s.consolidate = p.consolidate
    AND s.cores IS NOT DISTINCT FROM p.cores AND s.ram_gb IS NOT DISTINCT FROM p.ram_gb
CROSS JOIN (SELECT DISTINCT scenario FROM scenario_rules)
LEFT JOIN verdicts USING (profile, scenario)
