-- uses: fill_from
SELECT
    row_id,
    CASE cpu_speed WHEN '2.40GHz' THEN '2400'
                   WHEN '2.50GHz' THEN '2500'
                   WHEN '2.13GHz' THEN '2130'
                   WHEN 'Intel(R) Xeon(R) CPU E7- 4870  @ 2.40GHz' THEN '2400'
                   ELSE cpu_speed END AS cpu_speed
FROM fill_from
