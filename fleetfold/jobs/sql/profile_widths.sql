-- uses: inventory_rows
WITH longest AS (
    SELECT coalesce(max(length(COLUMNS(*)::VARCHAR)), 0)
    FROM (SELECT * REPLACE (date_trunc('second', added_at) AS added_at) FROM inventory_rows)
)
SELECT column_name, greatest(chars, length(column_name))::INTEGER AS width
FROM (UNPIVOT longest ON COLUMNS(*) INTO NAME column_name VALUE chars)
