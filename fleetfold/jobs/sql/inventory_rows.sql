SELECT * REPLACE (
    if(isnan(num_cores), NULL, num_cores) AS num_cores,
    if(isnan(installed_ram_gb), NULL, installed_ram_gb) AS installed_ram_gb,
    if(isnan(specint), NULL, specint) AS specint,
    if(isnan(max_cores_used), NULL, max_cores_used) AS max_cores_used,
    if(isnan(max_ram_used_gb), NULL, max_ram_used_gb) AS max_ram_used_gb
)
FROM inventory
