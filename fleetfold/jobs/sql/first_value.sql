SELECT data_center, system_name
FROM server_list
QUALIFY row_id = min(row_id) OVER (PARTITION BY data_center)
