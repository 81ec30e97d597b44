-- uses: listed_rows, combine_vm_sheets
SELECT
    l.* REPLACE (coalesce(l.environment, v.environment) AS environment, coalesce(l.os, v.os) AS os),
    v.* EXCLUDE (hostname, environment, os)
FROM listed_rows AS l LEFT JOIN combine_vm_sheets AS v ON system_name = hostname
