-- uses: listed_rows
SELECT row_id, cores, ram_gb, created_at, list_transform(
    [COLUMNS(* EXCLUDE (row_id, cores, ram_gb, created_at))],
    lambda cell: upper(cell[1]) || lower(cell[2:])
)[1]
FROM listed_rows
