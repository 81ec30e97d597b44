-- uses: guest_rows
SELECT guest_rows.*, hardware_model, cluster_name
FROM guest_rows
LEFT JOIN (FROM vm_hosts QUALIFY row_id = min(row_id) OVER (PARTITION BY hostname)) AS hosts
    ON parent_host = hosts.hostname
