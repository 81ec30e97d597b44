SELECT cpu_speed, min(row_id) AS first_seen FROM server_list GROUP BY cpu_speed
