-- uses: target_marks
SELECT
    coalesce(app_tier, 'Total') AS app_tier,
    sum(COLUMNS('unassigned|dl.*|oversize'))::BIGINT,
    count(*) AS total, grouping(app_tier) = 1 AS is_total
FROM target_marks
GROUP BY ROLLUP (app_tier)
