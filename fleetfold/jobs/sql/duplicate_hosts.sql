SELECT
    row_id, hostname,
    row_number() OVER (PARTITION BY hostname ORDER BY row_id) AS occurrence,
    min(row_id) OVER (PARTITION BY hostname) AS first_row,
    serial_number
FROM inventory
WHERE hostname IS NOT NULL AND hostname__type = 'text'
QUALIFY occurrence > 1
