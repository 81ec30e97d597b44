-- uses: sentence_case
SELECT
    row_id, coalesce(purpose, '') AS purpose,
    if(purpose LIKE '%Customer%' OR purpose LIKE '%drm%', 'One', 'Many') AS consolidate
FROM sentence_case
