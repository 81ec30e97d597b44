-- uses: reconcile_servers
SELECT DISTINCT list_row AS row_id, cpu_mhz AS cpu_speed FROM reconcile_servers
