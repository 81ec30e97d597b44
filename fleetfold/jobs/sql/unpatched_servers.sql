-- uses: listed_rows, merge_inventories
SELECT
    row_id, system_name,
    CASE WHEN coalesce(trim(system_name, ' '), '') = '' THEN 'no_name'
         WHEN lower(system_name) IN (SELECT hostname FROM merge_inventories) THEN 'case'
         WHEN lower(trim(system_name, ' ')) IN (SELECT trim(hostname, ' ') FROM merge_inventories)
         THEN 'spaces'
         WHEN nullif(lower(trim(split_part(system_name, '.', 1), ' ')), '')
             IN (SELECT trim(split_part(hostname, '.', 1), ' ') FROM merge_inventories)
         THEN 'domain'
         ELSE 'absent' END AS reason,
    cores IS NULL OR ram_gb IS NULL AS needs_size
FROM listed_rows ANTI JOIN merge_inventories ON system_name = hostname
