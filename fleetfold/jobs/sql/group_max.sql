-- uses: inventory_rows
SELECT server_model, cpu_model, max(specint) AS specint FROM inventory_rows GROUP BY ALL
