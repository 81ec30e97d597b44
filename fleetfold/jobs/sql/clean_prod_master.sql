SELECT
    row_id, row_number() OVER (ORDER BY hostname, row_id) - 1 AS ordinal,
    hostname, application, app_dependencies
FROM prod_master
WHERE hostname IS NOT NULL AND hostname__type = 'text'
