WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, md5(coalesce(text, '')) AS digest,
           string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM texts
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT (doc_id, digest)) >= 5
), judged AS (
    SELECT keyed.*, shared.key IS NOT NULL AND doc_id IS DISTINCT FROM owner AS dropped
    FROM keyed LEFT JOIN shared ON keyed.key = shared.key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY row_no, doc_id
