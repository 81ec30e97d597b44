-- uses: host_records
WITH lonely AS (
    SELECT short_name AS name, min(table_name) AS table_name
    FROM host_records
    WHERE short_name IS NOT NULL AND table_name IN ('server_list', 'inventory')
    GROUP BY short_name
    HAVING count(DISTINCT table_name) = 1
),
-- Two names are one edit apart if they agree before and after a gap of at most one character.
gaps AS (
    SELECT name, table_name, left(name, cut) AS head, substr(name, cut + 1 + gap) AS tail
    FROM lonely, range(length(name) + 1) AS cuts (cut), range(2) AS widths (gap)
),
pairs AS (
    SELECT DISTINCT l.name AS list_name, i.name AS inventory_name
    FROM gaps AS l JOIN gaps AS i USING (head, tail)
    WHERE l.table_name = 'server_list' AND i.table_name = 'inventory'
)
SELECT *, count(*) OVER (PARTITION BY list_name) AS candidate_count FROM pairs
