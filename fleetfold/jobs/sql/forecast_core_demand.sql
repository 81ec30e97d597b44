-- uses: monthly_core_demand
WITH span AS (
    SELECT min(modified_at) AS opening, date_diff('month', opening, max(modified_at)) + 1 AS months
    FROM server_edits
),
series AS (
    SELECT sites.data_center, months, month_no, coalesce(cores, 0) AS cores
    FROM (SELECT DISTINCT data_center FROM monthly_core_demand) AS sites
    CROSS JOIN (SELECT *, unnest(range(months)) AS month_no FROM span)
    LEFT JOIN monthly_core_demand AS demand
        ON demand.data_center = sites.data_center
        AND month_start = date_trunc('month', opening) + to_months(month_no)
),
trends AS (
    SELECT
        data_center, months, arg_max(cores, month_no) AS last_cores, avg(cores) AS mean,
        if(months = 1, 0, regr_slope(cores, month_no)) AS slope
    FROM series
    GROUP BY data_center, months
)
SELECT
    data_center, months::INTEGER AS month_count, last_cores, round(slope, 6) AS monthly_growth,
    round(greatest(mean + slope * ((months - 1) / 2 + 12), 0), 6) AS forecast_cores
FROM trends
