-- uses: guest_rows
SELECT parent_host, coalesce(sum(cpu), 0) AS cpu FROM guest_rows GROUP BY parent_host
