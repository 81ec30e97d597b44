-- uses: classify_servers, migration_waves, standard_targets
WITH hosts AS (
    SELECT nullif(lower(trim(hostname, ' ')), '') AS name, min(wave) AS wave
    FROM prod_master AS p
    JOIN migration_waves AS w ON lower(trim(p.application, ' ')) = w.application
    WHERE hostname__type = 'text'
    GROUP BY name
), due AS (
    SELECT c.data_center, c.app_tier, consolidate, target, c.cores, wave
    FROM classify_servers AS c
    JOIN server_list AS l ON list_row = row_id
    LEFT JOIN hosts ON lower(trim(l.system_name, ' ')) = name
    WHERE target != ''
), waves AS (
    SELECT data_center, target, wave, count(*) AS server_count, coalesce(sum(cores), 0) AS cores
    FROM due GROUP BY ALL
), pools AS (
    SELECT w.*, app_tier, consolidate, target_cores,
           count(*) AS members, coalesce(sum(d.cores), 0) AS demand
    FROM waves AS w
    JOIN due AS d USING (data_center, target)
    JOIN standard_targets USING (target)
    WHERE w.wave IS NULL OR d.wave <= w.wave
    GROUP BY ALL
), needs AS (
    SELECT data_center, target, wave, server_count, cores,
           sum(if(consolidate = 'One', members, ceil(demand / target_cores)))::BIGINT
               AS machines_needed
    FROM pools GROUP BY ALL
)
SELECT *, machines_needed - lag(machines_needed, 1, 0) OVER (
    PARTITION BY data_center, target ORDER BY wave NULLS LAST) AS machines_to_deliver
FROM needs
