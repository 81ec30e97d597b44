SELECT DISTINCT lower(trim(application, ' ')) AS application, lower(trim(hostname, ' ')) AS hostname
FROM prod_master
WHERE hostname__type = 'text' AND trim(application, ' ') != '' AND trim(hostname, ' ') != ''
