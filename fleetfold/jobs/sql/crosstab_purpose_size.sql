-- uses: target_marks
SELECT
    coalesce(purpose, 'Total') AS purpose, cores, ram_gb,
    sum(COLUMNS('unassigned|dl.*|oversize'))::BIGINT,
    count(*) AS total, grouping(purpose) = 1 AS is_total
FROM target_marks
WHERE cores IS NOT NULL AND ram_gb IS NOT NULL
GROUP BY GROUPING SETS ((purpose, cores, ram_gb), ())
HAVING count(*) > 0
