-- uses: distinct_edits
WITH targets AS (
    SELECT edit_id, row_id, modified_at,
        CASE WHEN edit_kind = 'delete' THEN NULL
             WHEN cores > 96 THEN 'Oversize'
             WHEN ram_gb > 1536 OR purpose ILIKE 'customer%' OR purpose ILIKE '_%drm%'
             THEN 'DL580-10-high'
             WHEN cores > 48 AND ram_gb <= 1536 THEN 'DL580-10-low'
             WHEN cores <= 48 AND ram_gb <= 768 THEN 'DL360-10-low'
             WHEN cores <= 48 AND ram_gb < 1536 THEN 'DL360-10-high'
             ELSE '' END AS new_target
    FROM distinct_edits
)
SELECT edit_id, row_id, modified_at, lag(new_target) OVER record AS old_target, new_target
FROM targets
WINDOW record AS (PARTITION BY row_id ORDER BY modified_at, edit_id)
QUALIFY row_number() OVER record > 1 AND old_target IS DISTINCT FROM new_target
