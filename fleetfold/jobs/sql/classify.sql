-- uses: matched_rules
SELECT
    * EXCLUDE (rules),
    CASE right(rules, 1) WHEN '0' THEN 'DL360-10-low'
                         WHEN '1' THEN 'DL360-10-high'
                         WHEN '2' THEN 'DL580-10-low'
                         WHEN '3' THEN 'DL580-10-high'
                         WHEN '4' THEN 'DL580-10-high'
                         WHEN '5' THEN 'Oversize'
                         ELSE '' END AS target
FROM matched_rules
