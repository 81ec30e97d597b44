-- uses: reconcile_servers
SELECT
    coalesce(sum(cores), 0) AS cores, count(*) AS server_count,
    count(*) - count(cores) AS unsized_count
FROM reconcile_servers
