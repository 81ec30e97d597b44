SELECT row_id, coalesce(cpu_speed, cpu_model_alt) AS cpu_speed FROM server_list
