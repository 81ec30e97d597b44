SELECT * REPLACE (
    if(isnan(cpu), NULL, cpu) AS cpu,
    if(isnan(memory_gb), NULL, memory_gb) AS memory_gb
)
FROM vm_servers
