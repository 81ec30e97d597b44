-- uses: inventory_rows
SELECT server_model, count(specint) AS value_count, false AS is_total
FROM inventory_rows
GROUP BY server_model
UNION ALL
SELECT 'Total', count(specint), true FROM inventory_rows
