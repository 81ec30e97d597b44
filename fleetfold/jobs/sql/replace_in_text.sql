-- uses: listed_rows
SELECT
    row_id, cores, ram_gb, created_at,
    regexp_replace(COLUMNS(* EXCLUDE (row_id, cores, ram_gb, created_at)), ', $', '')
FROM listed_rows
