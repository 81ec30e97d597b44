SELECT DISTINCT lower(trim(application, ' ')) AS application
FROM prod_master
WHERE trim(application, ' ') != ''
