-- uses: distinct_edits
WITH deciding AS (
    FROM distinct_edits
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY modified_at DESC, edit_id DESC) = 1
)
SELECT
    * REPLACE (
        if(isnan(cores), NULL, cores) AS cores,
        if(isnan(ram_gb), NULL, ram_gb) AS ram_gb
    ),
    NULL::BIGINT AS last_edit_id
FROM server_list ANTI JOIN deciding USING (row_id)
UNION ALL
SELECT
    row_id, e.system_name, e.data_center, e.app_tier, e.purpose, e.cores, e.ram_gb, cpu_speed,
    cpu_model_alt, server_model_alt, environment, os, serial_number, target_data_center,
    created_at, edit_id
FROM deciding AS e LEFT JOIN server_list USING (row_id)
WHERE edit_kind != 'delete'
