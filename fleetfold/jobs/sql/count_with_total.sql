SELECT data_center, count(*) AS row_count, false AS is_total FROM server_list GROUP BY data_center
UNION ALL
SELECT 'Total', count(*), true FROM server_list
