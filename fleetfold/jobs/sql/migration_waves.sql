-- uses: dependencies
WITH RECURSIVE reach (src, dst) AS (
    SELECT application, application FROM application_names
    UNION
    SELECT reach.src, step.dst FROM reach JOIN dependencies AS step ON reach.dst = step.src
),
units AS MATERIALIZED (
    SELECT there.src AS application, min(there.dst) AS unit_name, count(*) AS unit_size
    FROM reach AS there JOIN reach AS back ON there.src = back.dst AND there.dst = back.src
    GROUP BY there.src
),
needs AS MATERIALIZED (
    SELECT DISTINCT a.unit_name AS src, b.unit_name AS dst
    FROM dependencies
    JOIN units AS a ON src = a.application
    JOIN units AS b ON dst = b.application
    WHERE a.unit_name != b.unit_name
),
depths (unit_name, depth) AS (
    SELECT unit_name, 0 FROM units
    UNION
    SELECT src, depth + 1 FROM depths JOIN needs ON unit_name = dst
)
SELECT application, unit_name, unit_size, max(depth) AS wave
FROM units JOIN depths USING (unit_name)
GROUP BY ALL
