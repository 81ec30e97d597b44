-- uses: target_marks
SELECT
    coalesce(server_model_alt, 'Total') AS server_model_alt,
    sum(COLUMNS('unassigned|dl.*|oversize'))::BIGINT,
    count(*) AS total, grouping(server_model_alt) = 1 AS is_total
FROM target_marks
GROUP BY ROLLUP (server_model_alt)
