-- uses: dependencies
WITH RECURSIVE reach (src, dst, hops) USING KEY (src, dst) AS (
    SELECT application, application, 0 FROM application_names
    UNION ALL
    SELECT reach.src, step.dst, hops + 1
    FROM reach JOIN dependencies AS step ON reach.dst = step.src
    WHERE NOT EXISTS (
        FROM recurring.reach AS known WHERE known.src = reach.src AND known.dst = step.dst
    )
)
SELECT
    dst AS application, count(*) FILTER (hops = 1) AS direct_dependents,
    count(*) - 1 AS all_dependents, max(hops) AS max_hops
FROM reach
GROUP BY dst
