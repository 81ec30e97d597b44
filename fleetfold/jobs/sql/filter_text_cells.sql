-- uses: inventory_rows
SELECT * FROM inventory_rows WHERE hostname IS NOT NULL AND hostname__type = 'text'
