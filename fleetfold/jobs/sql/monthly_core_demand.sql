-- uses: server_history
WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(modified_at)), max(modified_at), INTERVAL 1 MONTH
    )) AS month_start
    FROM server_edits
)
SELECT
    month_start::DATE AS month_start, coalesce(lower(trim(data_center, ' ')), '') AS data_center,
    count(*) AS server_count, coalesce(sum(cores), 0) AS cores, coalesce(sum(ram_gb), 0) AS ram_gb
FROM months
JOIN server_history
    ON coalesce(valid_from, '-infinity') < month_start + INTERVAL 1 MONTH
    AND coalesce(valid_to, 'infinity') >= month_start + INTERVAL 1 MONTH
GROUP BY ALL
