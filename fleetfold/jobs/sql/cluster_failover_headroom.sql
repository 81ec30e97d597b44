-- uses: host_overcommit
WITH hosts AS (
    SELECT
        cluster_name, greatest(host_memory_gb, 0) AS memory,
        sum(memory) OVER (PARTITION BY cluster_name) AS capacity_gb,
        sum(guest_memory_gb) OVER (PARTITION BY cluster_name) AS demand_gb,
        sum(memory) OVER (PARTITION BY cluster_name ORDER BY memory DESC, host_name) AS lost
    FROM host_overcommit
    WHERE cluster_name IS NOT NULL
)
SELECT
    cluster_name, count(*) AS host_count, capacity_gb, demand_gb,
    capacity_gb - max(memory) - demand_gb AS headroom_gb,
    if(demand_gb > capacity_gb, NULL, count(*) FILTER (capacity_gb - lost >= demand_gb))
        AS spare_hosts
FROM hosts
GROUP BY cluster_name, capacity_gb, demand_gb
