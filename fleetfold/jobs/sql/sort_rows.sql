-- uses: listed_rows
SELECT * FROM listed_rows ORDER BY system_name NULLS LAST, row_id
