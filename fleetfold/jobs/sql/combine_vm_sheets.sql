SELECT * REPLACE (
    if(isnan(cpu), NULL, cpu) AS cpu,
    if(isnan(memory_gb), NULL, memory_gb) AS memory_gb
)
FROM (
    SELECT row_id AS guest_row, NULL::BIGINT AS host_row, * EXCLUDE (row_id) FROM vm_servers
    UNION ALL BY NAME
    SELECT row_id AS host_row, * EXCLUDE (row_id) FROM vm_hosts
)
QUALIFY count(*) OVER (PARTITION BY hostname) = 1
