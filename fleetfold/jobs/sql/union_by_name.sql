-- uses: guest_rows, host_rows
SELECT row_id AS guest_row, NULL::BIGINT AS host_row, * EXCLUDE (row_id) FROM guest_rows
UNION ALL BY NAME
SELECT row_id AS host_row, * EXCLUDE (row_id) FROM host_rows
