-- uses: listed_rows
SELECT row_id, system_name, data_center, app_tier, purpose, cores, ram_gb, cpu_speed, environment
FROM listed_rows
