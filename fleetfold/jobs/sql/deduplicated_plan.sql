-- uses: classify_servers, standard_targets
WITH kept AS (
    FROM classify_servers
    QUALIFY row_number() OVER (
        PARTITION BY lower(trim(system_name, ' ')), if(trim(system_name, ' ') = '', list_row, NULL)
        ORDER BY list_row DESC, inventory_row DESC NULLS LAST, guest_row DESC NULLS LAST,
            host_row DESC NULLS LAST
    ) = 1
)
SELECT
    data_center, app_tier, consolidate, target,
    coalesce(sum(cores), 0) AS cores,
    count(*) AS server_count,
    if(consolidate = 'One', count(*), ceil(coalesce(sum(cores), 0) / max(target_cores)))::BIGINT
        AS consolidated_count
FROM kept JOIN standard_targets USING (target)
GROUP BY data_center, app_tier, consolidate, target
