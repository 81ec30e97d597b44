SELECT
    row_id, system_name,
    row_number() OVER (PARTITION BY system_name ORDER BY row_id) AS occurrence,
    min(row_id) OVER (PARTITION BY system_name) AS first_row
FROM server_list
QUALIFY occurrence > 1
