-- uses: merge_inventories, host_records
WITH hosts AS (
    SELECT
        hostname, count(*) AS row_count, max(coalesce(cpu, num_cores)) AS cores,
        lower(trim(split_part(hostname, '.', 1), ' ')) AS short
    FROM merge_inventories ANTI JOIN server_list ON hostname = system_name
    WHERE hostname IS NOT NULL
    GROUP BY hostname
)
SELECT
    hostname, row_count, cores,
    EXISTS (FROM host_records WHERE short_name = short AND table_name = 'server_list')
        AS nearly_listed,
    EXISTS (FROM host_records WHERE short_name = short AND table_name = 'prod_master')
        AS in_production
FROM hosts
