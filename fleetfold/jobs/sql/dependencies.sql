-- uses: application_names
SELECT DISTINCT lower(trim(application, ' ')) AS src, lower(trim(needed, ' ')) AS dst
FROM (SELECT application, unnest(string_split(app_dependencies, ',')) AS needed FROM prod_master)
WHERE src != '' AND src != dst AND dst IN (FROM application_names)
