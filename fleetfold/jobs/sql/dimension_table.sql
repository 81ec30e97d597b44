-- uses: standard_targets, classify
SELECT target, target_cores, target_memory_gb, count(row_id) AS server_count
FROM standard_targets LEFT JOIN classify USING (target)
GROUP BY ALL
