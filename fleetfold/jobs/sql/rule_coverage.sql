-- uses: classify_servers
SELECT
    rule_no,
    count(rules) AS match_count,
    count(*) FILTER (right(rules, 1) = rule_no::VARCHAR) AS win_count,
    count(*) FILTER (rules = rule_no::VARCHAR) AS sole_count,
    count(*) FILTER (target != own_target) AS overruled_count
FROM (VALUES
    (0, 'DL360-10-low'), (1, 'DL360-10-high'), (2, 'DL580-10-low'),
    (3, 'DL580-10-high'), (4, 'DL580-10-high'), (5, 'Oversize')
) AS rule_set (rule_no, own_target)
LEFT JOIN classify_servers ON contains(rules, rule_no::VARCHAR)
GROUP BY rule_no
