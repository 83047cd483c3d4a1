-- NULL and dangling foreign keys for every reference between the tables.
SELECT 'city' AS child_table, 'id_state' AS child_column, 'state' AS parent_table, count(*) AS rows, count(*) FILTER (WHERE c.id_state IS NULL) AS null_refs, count(*) FILTER (WHERE c.id_state IS NOT NULL AND c.id_state NOT IN (SELECT id FROM (SELECT id FROM ref_code WHERE code_set = 'state') WHERE id IS NOT NULL)) AS dangling_refs, count(DISTINCT c.id_state) FILTER (WHERE c.id_state IS NOT NULL AND c.id_state NOT IN (SELECT id FROM (SELECT id FROM ref_code WHERE code_set = 'state') WHERE id IS NOT NULL)) AS dangling_keys FROM city c
UNION ALL
SELECT 'district' AS child_table, 'id_city' AS child_column, 'city' AS parent_table, count(*) AS rows, count(*) FILTER (WHERE c.id_city IS NULL) AS null_refs, count(*) FILTER (WHERE c.id_city IS NOT NULL AND c.id_city NOT IN (SELECT id FROM city WHERE id IS NOT NULL)) AS dangling_refs, count(DISTINCT c.id_city) FILTER (WHERE c.id_city IS NOT NULL AND c.id_city NOT IN (SELECT id FROM city WHERE id IS NOT NULL)) AS dangling_keys FROM district c
UNION ALL
SELECT 'district' AS child_table, 'id_zone' AS child_column, 'zone' AS parent_table, count(*) AS rows, count(*) FILTER (WHERE c.id_zone IS NULL) AS null_refs, count(*) FILTER (WHERE c.id_zone IS NOT NULL AND c.id_zone NOT IN (SELECT id FROM (SELECT id FROM ref_code WHERE code_set = 'zone') WHERE id IS NOT NULL)) AS dangling_refs, count(DISTINCT c.id_zone) FILTER (WHERE c.id_zone IS NOT NULL AND c.id_zone NOT IN (SELECT id FROM (SELECT id FROM ref_code WHERE code_set = 'zone') WHERE id IS NOT NULL)) AS dangling_keys FROM district c
UNION ALL
SELECT 'branch' AS child_table, 'id_district' AS child_column, 'district' AS parent_table, count(*) AS rows, count(*) FILTER (WHERE c.id_district IS NULL) AS null_refs, count(*) FILTER (WHERE c.id_district IS NOT NULL AND c.id_district NOT IN (SELECT id FROM district WHERE id IS NOT NULL)) AS dangling_refs, count(DISTINCT c.id_district) FILTER (WHERE c.id_district IS NOT NULL AND c.id_district NOT IN (SELECT id FROM district WHERE id IS NOT NULL)) AS dangling_keys FROM branch c
UNION ALL
SELECT 'shopper' AS child_table, 'id_district' AS child_column, 'district' AS parent_table, count(*) AS rows, count(*) FILTER (WHERE c.id_district IS NULL) AS null_refs, count(*) FILTER (WHERE c.id_district IS NOT NULL AND c.id_district NOT IN (SELECT id FROM district WHERE id IS NOT NULL)) AS dangling_refs, count(DISTINCT c.id_district) FILTER (WHERE c.id_district IS NOT NULL AND c.id_district NOT IN (SELECT id FROM district WHERE id IS NOT NULL)) AS dangling_keys FROM shopper c
UNION ALL
SELECT 'shopper' AS child_table, 'id_marital_status' AS child_column, 'marital_status' AS parent_table, count(*) AS rows, count(*) FILTER (WHERE c.id_marital_status IS NULL) AS null_refs, count(*) FILTER (WHERE c.id_marital_status IS NOT NULL AND c.id_marital_status NOT IN (SELECT id FROM (SELECT id FROM ref_code WHERE code_set = 'marital_status') WHERE id IS NOT NULL)) AS dangling_refs, count(DISTINCT c.id_marital_status) FILTER (WHERE c.id_marital_status IS NOT NULL AND c.id_marital_status NOT IN (SELECT id FROM (SELECT id FROM ref_code WHERE code_set = 'marital_status') WHERE id IS NOT NULL)) AS dangling_keys FROM shopper c
UNION ALL
SELECT 'employee' AS child_table, 'id_department' AS child_column, 'department' AS parent_table, count(*) AS rows, count(*) FILTER (WHERE c.id_department IS NULL) AS null_refs, count(*) FILTER (WHERE c.id_department IS NOT NULL AND c.id_department NOT IN (SELECT id FROM (SELECT id FROM ref_code WHERE code_set = 'department') WHERE id IS NOT NULL)) AS dangling_refs, count(DISTINCT c.id_department) FILTER (WHERE c.id_department IS NOT NULL AND c.id_department NOT IN (SELECT id FROM (SELECT id FROM ref_code WHERE code_set = 'department') WHERE id IS NOT NULL)) AS dangling_keys FROM employee c
UNION ALL
SELECT 'product' AS child_table, 'id_product_group' AS child_column, 'product_group' AS parent_table, count(*) AS rows, count(*) FILTER (WHERE c.id_product_group IS NULL) AS null_refs, count(*) FILTER (WHERE c.id_product_group IS NOT NULL AND c.id_product_group NOT IN (SELECT id FROM (SELECT id FROM ref_code WHERE code_set = 'product_group') WHERE id IS NOT NULL)) AS dangling_refs, count(DISTINCT c.id_product_group) FILTER (WHERE c.id_product_group IS NOT NULL AND c.id_product_group NOT IN (SELECT id FROM (SELECT id FROM ref_code WHERE code_set = 'product_group') WHERE id IS NOT NULL)) AS dangling_keys FROM product c
UNION ALL
SELECT 'product' AS child_table, 'id_supplier' AS child_column, 'provider' AS parent_table, count(*) AS rows, count(*) FILTER (WHERE c.id_supplier IS NULL) AS null_refs, count(*) FILTER (WHERE c.id_supplier IS NOT NULL AND c.id_supplier NOT IN (SELECT id FROM provider WHERE id IS NOT NULL)) AS dangling_refs, count(DISTINCT c.id_supplier) FILTER (WHERE c.id_supplier IS NOT NULL AND c.id_supplier NOT IN (SELECT id FROM provider WHERE id IS NOT NULL)) AS dangling_keys FROM product c
UNION ALL
SELECT 'sale' AS child_table, 'id_customer' AS child_column, 'shopper' AS parent_table, count(*) AS rows, count(*) FILTER (WHERE c.id_customer IS NULL) AS null_refs, count(*) FILTER (WHERE c.id_customer IS NOT NULL AND c.id_customer NOT IN (SELECT id FROM shopper WHERE id IS NOT NULL)) AS dangling_refs, count(DISTINCT c.id_customer) FILTER (WHERE c.id_customer IS NOT NULL AND c.id_customer NOT IN (SELECT id FROM shopper WHERE id IS NOT NULL)) AS dangling_keys FROM sale c
UNION ALL
SELECT 'sale' AS child_table, 'id_branch' AS child_column, 'branch' AS parent_table, count(*) AS rows, count(*) FILTER (WHERE c.id_branch IS NULL) AS null_refs, count(*) FILTER (WHERE c.id_branch IS NOT NULL AND c.id_branch NOT IN (SELECT id FROM branch WHERE id IS NOT NULL)) AS dangling_refs, count(DISTINCT c.id_branch) FILTER (WHERE c.id_branch IS NOT NULL AND c.id_branch NOT IN (SELECT id FROM branch WHERE id IS NOT NULL)) AS dangling_keys FROM sale c
UNION ALL
SELECT 'sale' AS child_table, 'id_employee' AS child_column, 'employee' AS parent_table, count(*) AS rows, count(*) FILTER (WHERE c.id_employee IS NULL) AS null_refs, count(*) FILTER (WHERE c.id_employee IS NOT NULL AND c.id_employee NOT IN (SELECT id FROM employee WHERE id IS NOT NULL)) AS dangling_refs, count(DISTINCT c.id_employee) FILTER (WHERE c.id_employee IS NOT NULL AND c.id_employee NOT IN (SELECT id FROM employee WHERE id IS NOT NULL)) AS dangling_keys FROM sale c
UNION ALL
SELECT 'sale_item' AS child_table, 'id_sale' AS child_column, 'sale' AS parent_table, count(*) AS rows, count(*) FILTER (WHERE c.id_sale IS NULL) AS null_refs, count(*) FILTER (WHERE c.id_sale IS NOT NULL AND c.id_sale NOT IN (SELECT id FROM sale WHERE id IS NOT NULL)) AS dangling_refs, count(DISTINCT c.id_sale) FILTER (WHERE c.id_sale IS NOT NULL AND c.id_sale NOT IN (SELECT id FROM sale WHERE id IS NOT NULL)) AS dangling_keys FROM sale_item c
UNION ALL
SELECT 'sale_item' AS child_table, 'id_product' AS child_column, 'product' AS parent_table, count(*) AS rows, count(*) FILTER (WHERE c.id_product IS NULL) AS null_refs, count(*) FILTER (WHERE c.id_product IS NOT NULL AND c.id_product NOT IN (SELECT id FROM product WHERE id IS NOT NULL)) AS dangling_refs, count(DISTINCT c.id_product) FILTER (WHERE c.id_product IS NOT NULL AND c.id_product NOT IN (SELECT id FROM product WHERE id IS NOT NULL)) AS dangling_keys FROM sale_item c
