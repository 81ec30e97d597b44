-- uses: inventory_rows
SELECT DISTINCT server_model, cpu_model, num_cores FROM inventory_rows
