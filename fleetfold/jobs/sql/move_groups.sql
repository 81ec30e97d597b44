-- uses: deployments
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT a.application, b.application AS other
    FROM deployments AS a JOIN deployments AS b USING (hostname)
),
chains (application, other) AS (
    FROM links
    UNION
    SELECT chains.application, links.other
    FROM chains JOIN links ON chains.other = links.application
),
members AS (SELECT application, min(other) AS move_group FROM chains GROUP BY application)
SELECT application, move_group, group_applications, group_hosts
FROM members
JOIN (
    SELECT
        move_group, count(DISTINCT application) AS group_applications,
        count(DISTINCT hostname) AS group_hosts
    FROM members JOIN deployments USING (application)
    GROUP BY move_group
) USING (move_group)
