-- uses: listed_rows, inventory_rows, guest_rows, host_rows
WITH cells AS (
    SELECT 'server_list' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM listed_rows)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'inventory', * FROM (SELECT COLUMNS(*)::VARCHAR FROM inventory_rows)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'vm_servers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM guest_rows)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'vm_hosts', * FROM (SELECT COLUMNS(*)::VARCHAR FROM host_rows)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'prod_master', * FROM (SELECT COLUMNS(*)::VARCHAR FROM prod_master)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name, column_name,
    sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS missing_count,
    coalesce(sum(n) FILTER (trim(cell, ' ') = ''), 0)::BIGINT AS blank_count,
    count(cell) AS distinct_count,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
GROUP BY ALL
