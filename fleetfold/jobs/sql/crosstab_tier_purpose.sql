-- uses: target_marks
SELECT
    coalesce(app_tier, 'Total') AS app_tier, coalesce(purpose, '') AS purpose,
    sum(COLUMNS('unassigned|dl.*|oversize'))::BIGINT,
    count(*) AS total, grouping(purpose) = 1 AS is_total
FROM target_marks
GROUP BY GROUPING SETS ((app_tier, purpose), ())
