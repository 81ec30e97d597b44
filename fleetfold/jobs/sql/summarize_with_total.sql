-- uses: listed_rows
SELECT
    data_center, app_tier, count(*) AS server_count, coalesce(sum(cores), 0) AS cores,
    false AS is_total
FROM listed_rows
GROUP BY ALL
UNION ALL
SELECT 'Total', '', count(*), coalesce(sum(cores), 0), true FROM listed_rows HAVING count(*) > 0
