-- uses: listed_rows
SELECT
    row_id, system_name AS "System name", data_center AS "Data Center", app_tier AS "App Tier",
    purpose AS "Server Purpose", cores AS "Present State Cores", ram_gb AS "Present State RAM GB",
    cpu_speed AS "CPU Speed", cpu_model_alt AS "CPU model", server_model_alt AS "Server model",
    environment AS "Environment", os AS "OS", serial_number AS "Server serial number",
    target_data_center AS "Target Data Center", created_at AS "CreationTimestamp"
FROM listed_rows
