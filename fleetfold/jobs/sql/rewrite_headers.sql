-- uses: inventory_rows
SELECT * RENAME (hostname AS system_name, hostname__type AS system_name__type) FROM inventory_rows
