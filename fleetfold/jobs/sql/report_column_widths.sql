-- uses: classify_servers
WITH longest AS (
    SELECT coalesce(max(length(COLUMNS(*)::VARCHAR)), 0)
    FROM (
        SELECT * EXCLUDE (list_row, inventory_row, guest_row, host_row) REPLACE (
            date_trunc('second', created_at) AS created_at,
            date_trunc('second', added_at) AS added_at
        )
        FROM classify_servers
    )
)
SELECT
    column_name,
    greatest(chars, length(column_name))::INTEGER AS width,
    column_name NOT IN (
        'system_name', 'app_tier', 'cpu_mhz', 'data_center', 'environment', 'hardware_model',
        'memory_gb', 'cores', 'ram_gb', 'server_model', 'purpose', 'consolidate', 'rules', 'target'
    ) AS is_hidden
FROM (UNPIVOT longest ON COLUMNS(*) INTO NAME column_name VALUE chars)
