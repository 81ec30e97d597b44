-- uses: listed_rows
SELECT coalesce(sum(cores), 0) AS cores FROM listed_rows
