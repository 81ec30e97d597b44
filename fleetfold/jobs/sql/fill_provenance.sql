-- uses: listed_rows, reconcile_servers
WITH servers AS (
    SELECT s.*, l.cores AS own_cores, l.ram_gb AS own_ram_gb
    FROM reconcile_servers AS s JOIN listed_rows AS l ON list_row = row_id
),
readings (data_center, size_field, reading, own, from_vm, from_inventory) AS (
    SELECT data_center, 'cores', cores, own_cores, cpu, num_cores FROM servers
    UNION ALL
    SELECT data_center, 'ram_gb', ram_gb, own_ram_gb, memory_gb, installed_ram_gb FROM servers
)
SELECT
    data_center, size_field,
    CASE WHEN own IS NOT NULL THEN 'list'
         WHEN from_vm IS NOT NULL THEN 'vm'
         WHEN from_inventory IS NOT NULL THEN 'inventory'
         ELSE 'missing' END AS origin,
    count(*) AS server_count, coalesce(sum(reading), 0) AS amount
FROM readings
GROUP BY ALL
