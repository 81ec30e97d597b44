-- uses: distinct_edits
SELECT
    modified_at::DATE AS edit_day, coalesce(lower(trim(modified_by, ' ')), '') AS account,
    count(*) AS edit_count,
    count(*) FILTER (edit_kind = 'delete') AS delete_count,
    count(DISTINCT row_id) AS record_count,
    count(*) FILTER (received_at > modified_at + INTERVAL 1 HOUR) AS late_count
FROM distinct_edits
GROUP BY ALL
