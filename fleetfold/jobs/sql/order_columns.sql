-- uses: guest_rows
SELECT hostname, cpu, environment, memory_gb, os, parent_host, row_id FROM guest_rows
