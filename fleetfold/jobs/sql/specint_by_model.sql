-- uses: reconcile_servers
SELECT server_model, max(specint) AS max_specint FROM reconcile_servers GROUP BY server_model
