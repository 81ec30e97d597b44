-- uses: reconcile_servers
SELECT DISTINCT server_model, cpu_mhz FROM reconcile_servers
