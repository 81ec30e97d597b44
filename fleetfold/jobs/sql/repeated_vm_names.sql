-- uses: union_by_name
SELECT
    hostname, count(guest_row) AS guest_rows, count(host_row) AS host_rows,
    count(DISTINCT cpu) > 1 OR count(DISTINCT memory_gb) > 1 AS sizes_differ
FROM union_by_name
GROUP BY hostname
HAVING count(*) > 1
