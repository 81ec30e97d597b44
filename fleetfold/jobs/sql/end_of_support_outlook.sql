-- uses: reconcile_servers
WITH dated AS (
    SELECT data_center, cores, trim(eosl, ' ') AS typed,
        CASE WHEN regexp_full_match(typed, '\d{4}-\d\d-\d\d') THEN try_strptime(typed, '%Y-%m-%d')
             WHEN regexp_full_match(typed, '\d\d?/\d\d?/\d{4}') THEN try_strptime(typed, '%m/%d/%Y')
             WHEN regexp_full_match(typed, '\d{4}') THEN try_strptime(typed || '1231', '%Y%m%d')
        END AS last_day
    FROM reconcile_servers
),
quarters AS (
    SELECT
        data_center,
        if(year(last_day) >= 1900, date_trunc('quarter', last_day)::DATE, NULL) AS quarter_start,
        count(*) AS server_count, coalesce(sum(cores), 0) AS cores
    FROM dated
    GROUP BY ALL
)
SELECT *, sum(if(quarter_start IS NULL, NULL, cores)) OVER (
    PARTITION BY data_center ORDER BY quarter_start NULLS FIRST
) AS cumulative_cores
FROM quarters
