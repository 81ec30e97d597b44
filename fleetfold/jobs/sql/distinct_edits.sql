SELECT DISTINCT * REPLACE (
    if(isnan(cores), NULL, cores) AS cores,
    if(isnan(ram_gb), NULL, ram_gb) AS ram_gb
)
FROM server_edits
