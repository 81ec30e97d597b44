-- uses: listed_rows, classify_servers
WITH tried AS (
    SELECT
        list_row, inventory_row, guest_row, host_row, c.system_name, c.data_center,
        c.cores AS old_cores, coalesce(l.cores, num_cores, cpu) AS new_cores,
        c.ram_gb AS old_ram_gb, coalesce(l.ram_gb, installed_ram_gb, memory_gb) AS new_ram_gb,
        cpu_mhz AS old_cpu_mhz,
        CASE coalesce(l.cpu_speed, l.cpu_model_alt)
            WHEN '2.60GHz' THEN 2600 WHEN '3.00GHz' THEN 3000 ELSE cpu_mhz END AS new_cpu_mhz,
        consolidate AS old_consolidate,
        if(regexp_matches(c.purpose, '[Cc]ustomer|[Dd]rm'), 'One', 'Many') AS new_consolidate,
        target AS old_target,
        CASE WHEN new_cores > 96 THEN 'Oversize'
             WHEN new_consolidate = 'One' OR new_ram_gb > 1536 THEN 'DL580-10-high'
             WHEN new_cores > 48 AND new_ram_gb <= 1536 THEN 'DL580-10-low'
             WHEN new_cores <= 48 AND new_ram_gb <= 768 THEN 'DL360-10-low'
             WHEN new_cores <= 48 AND new_ram_gb < 1536 THEN 'DL360-10-high'
             ELSE '' END AS new_target
    FROM classify_servers AS c JOIN listed_rows AS l ON list_row = l.row_id
)
SELECT * FROM tried
WHERE (old_cores, old_ram_gb, old_cpu_mhz, old_consolidate, old_target)
    IS DISTINCT FROM (new_cores, new_ram_gb, new_cpu_mhz, new_consolidate, new_target)
