-- uses: reconcile_servers
SELECT
    row_id, system_name, coalesce(cpu_speed, cpu_model_alt) AS speed_text,
    CASE WHEN cpu_speed IS NOT NULL THEN 'bad_speed'
         WHEN cpu_model_alt IS NOT NULL THEN 'bad_model'
         ELSE 'missing' END AS reason
FROM server_list
WHERE row_id IN (SELECT list_row FROM reconcile_servers WHERE cpu_mhz IS NULL)
