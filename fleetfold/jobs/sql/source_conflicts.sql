-- uses: host_records
SELECT
    short_name, size_field, count(*) AS reading_count, count(DISTINCT reading) AS value_count,
    count(DISTINCT table_name) AS source_count, min(reading) AS low_value,
    max(reading) AS high_value
FROM host_records UNPIVOT (reading FOR size_field IN (cores, ram_gb))
WHERE short_name IN (SELECT short_name FROM host_records WHERE table_name = 'server_list')
GROUP BY ALL
HAVING value_count > 1
