-- uses: guest_rows
SELECT * FROM guest_rows QUALIFY count(*) OVER (PARTITION BY hostname) = 1
