-- uses: deployments, listed_rows
WITH records AS (
    SELECT
        lower(trim(system_name, ' ')) AS hostname, row_id, cores,
        nullif(lower(trim(data_center, ' ')), '') AS site
    FROM listed_rows
    QUALIFY row_id = max(row_id) OVER (PARTITION BY hostname)
)
SELECT
    application, count(*) AS host_count, count(row_id) AS listed_count,
    count(*) FILTER (tenants > 1) AS shared_count, count(DISTINCT site) AS site_count,
    coalesce(sum(cores / tenants), 0) AS allocated_cores
FROM (SELECT *, count(*) OVER (PARTITION BY hostname) AS tenants FROM deployments)
LEFT JOIN records USING (hostname)
GROUP BY application
