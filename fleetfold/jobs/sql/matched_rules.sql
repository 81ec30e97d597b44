-- uses: flag_by_substring
SELECT row_id, coalesce(data_center, '') AS data_center, cores, ram_gb, consolidate, concat_ws(
    ', ',
    if(ram_gb <= 768 AND cores <= 48, 0, NULL),
    if(ram_gb > 768 AND ram_gb < 1536 AND cores <= 48, 1, NULL),
    if(cores > 48 AND ram_gb <= 1536, 2, NULL),
    if(ram_gb > 1536, 3, NULL),
    if(consolidate = 'One', 4, NULL),
    if(cores > 96, 5, NULL)
) AS rules
FROM sentence_case JOIN flag_by_substring USING (row_id)
