SELECT * FROM prod_master WHERE hostname IS NOT NULL
