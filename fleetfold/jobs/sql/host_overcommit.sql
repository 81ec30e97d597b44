-- uses: guest_rows, host_rows
WITH hosts AS (
    SELECT
        lower(trim(hostname, ' ')) AS host_name, true AS is_listed,
        nullif(lower(trim(cluster_name, ' ')), '') AS cluster_name, cpu, memory_gb
    FROM host_rows
    WHERE host_name != ''
    QUALIFY row_id = max(row_id) OVER (PARTITION BY host_name)
),
guests AS (
    SELECT lower(trim(parent_host, ' ')) AS host_name, true AS is_guest, cpu, memory_gb
    FROM guest_rows
    WHERE trim(hostname, ' ') != ''
    QUALIFY row_id = max(row_id) OVER (PARTITION BY lower(trim(hostname, ' '))) AND host_name != ''
)
SELECT
    host_name, is_listed IS NOT NULL AS is_listed, cluster_name,
    h.cpu AS host_cpu, h.memory_gb AS host_memory_gb,
    count(is_guest) AS guest_count,
    coalesce(sum(g.cpu), 0) AS guest_cpu,
    coalesce(sum(g.memory_gb), 0) AS guest_memory_gb,
    if(host_cpu > 0, guest_cpu / host_cpu, NULL) AS cpu_ratio,
    if(host_memory_gb > 0, guest_memory_gb / host_memory_gb, NULL) AS memory_ratio
FROM hosts AS h FULL JOIN guests AS g USING (host_name)
GROUP BY host_name, is_listed, cluster_name, h.cpu, h.memory_gb
