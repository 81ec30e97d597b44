-- uses: host_records
WITH RECURSIVE source_rows AS (
    SELECT
        struct_pack(table_name, row_id) AS id, short_name,
        nullif(lower(trim(serial_number, ' ')), '') AS serial
    FROM host_records
    WHERE table_name != 'prod_master'
),
identifiers AS (
    FROM source_rows UNPIVOT (identifier FOR kind IN (short_name, serial))
    QUALIFY count(*) OVER (PARTITION BY kind, identifier) <= 20
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM identifiers AS a JOIN identifiers AS b USING (kind, identifier)
),
chains (id, other) AS (
    SELECT id, id FROM source_rows
    UNION
    SELECT chains.id, links.other FROM chains JOIN links ON chains.other = links.id
)
SELECT
    id.table_name, id.row_id, min(other).table_name AS machine_table,
    min(other).row_id AS machine_row, count(*) AS record_count
FROM chains
GROUP BY id
