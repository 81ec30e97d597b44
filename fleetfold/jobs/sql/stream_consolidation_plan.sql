-- uses: upsert_server_list as listed_rows, consolidation_plan
FROM consolidation_plan
