-- uses: classify_servers
SELECT
    app_tier, purpose, cores, ram_gb, server_model_alt,
    if(target = '', 1, NULL) AS unassigned,
    if(target = 'DL360-10-low', 1, NULL) AS dl360_10_low,
    if(target = 'DL360-10-high', 1, NULL) AS dl360_10_high,
    if(target = 'DL580-10-low', 1, NULL) AS dl580_10_low,
    if(target = 'DL580-10-high', 1, NULL) AS dl580_10_high,
    if(target = 'Oversize', 1, NULL) AS oversize
FROM classify_servers
