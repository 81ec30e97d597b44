SELECT
    row_id, system_name, row_number() OVER (ORDER BY system_name NULLS LAST, row_id) - 1 AS ordinal
FROM server_list
