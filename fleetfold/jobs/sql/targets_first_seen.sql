-- uses: server_report, standard_targets
SELECT
    target, (row_number() OVER (ORDER BY min(ordinal)) - 1)::INTEGER AS seen_order,
    min(ordinal) AS first_ordinal, arg_min(system_name, ordinal) AS first_server, target_cores
FROM server_report JOIN standard_targets USING (target)
GROUP BY target, target_cores
