-- uses: classify, standard_targets
SELECT
    data_center, consolidate, target,
    coalesce(sum(cores), 0) AS cores,
    count(*) AS server_count,
    if(consolidate = 'One', count(*), ceil(coalesce(sum(cores), 0) / max(target_cores)))::BIGINT
        AS consolidated_count
FROM classify JOIN standard_targets USING (target)
GROUP BY data_center, consolidate, target
