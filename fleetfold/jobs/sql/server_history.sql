-- uses: listed_rows, distinct_edits
WITH events AS (
    SELECT *, if(
        edit_kind = 'delete', NULL,
        struct_pack(system_name, data_center, app_tier, purpose, cores, ram_gb)
    ) AS state
    FROM (FROM distinct_edits UNION ALL BY NAME FROM listed_rows)
),
changes AS (
    FROM events
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY row_id ORDER BY modified_at NULLS FIRST, edit_id)
)
SELECT
    row_id, count(state) OVER record AS version_no, edit_id,
    modified_at AS valid_from, lead(modified_at) OVER record AS valid_to,
    system_name, data_center, app_tier, purpose, cores, ram_gb
FROM changes
WINDOW record AS (PARTITION BY row_id ORDER BY modified_at NULLS FIRST, edit_id)
QUALIFY state IS NOT NULL
