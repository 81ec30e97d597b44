-- uses: listed_rows
SELECT data_center, app_tier, coalesce(sum(cores), 0) AS cores, max(ram_gb) AS ram_gb
FROM listed_rows
WHERE data_center IS NOT NULL AND app_tier IS NOT NULL
GROUP BY ALL
