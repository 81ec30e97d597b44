-- uses: filter_text_cells, combine_vm_sheets
SELECT
    hostname, i.* EXCLUDE (hostname, hostname__type),
    v.* EXCLUDE (hostname) RENAME (environment AS environment_dup, os AS os_dup)
FROM filter_text_cells AS i FULL JOIN combine_vm_sheets AS v USING (hostname)
