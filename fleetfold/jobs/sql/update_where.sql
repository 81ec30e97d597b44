SELECT
    row_id, server_model,
    CASE WHEN hardware_abstraction IS DISTINCT FROM '' THEN hardware_abstraction
         WHEN server_model = 'Vmware virtual platform' THEN 'Vmguest'
         ELSE 'Bare-metal' END AS hardware_abstraction
FROM inventory
