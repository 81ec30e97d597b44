SELECT row_id, lower(hostname) AS hostname FROM inventory
