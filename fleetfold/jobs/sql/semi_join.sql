-- uses: inventory_rows
SELECT * FROM inventory_rows WHERE hostname IN (SELECT system_name FROM server_list)
