-- uses: listed_rows
SELECT *, 'Many' AS consolidate, '' AS rules, '' AS target FROM listed_rows
