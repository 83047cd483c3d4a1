-- Rows of each star table's base that survive its joins, and the rows each star table holds.
WITH st AS (SELECT id, name FROM ref_code WHERE code_set = 'state'),
zn AS (SELECT id, name FROM ref_code WHERE code_set = 'zone'),
ms AS (SELECT id, name FROM ref_code WHERE code_set = 'marital_status'),
dp AS (SELECT id, name FROM ref_code WHERE code_set = 'department'),
pg AS (SELECT id, name FROM ref_code WHERE code_set = 'product_group'),
geo AS (SELECT d.id AS district_key FROM district d JOIN city c ON d.id_city = c.id
        JOIN st ON c.id_state = st.id JOIN zn ON d.id_zone = zn.id),
fs AS (SELECT count(*) AS n FROM sale s JOIN sale_item si ON s.id = si.id_sale JOIN product p ON p.id = si.id_product),
dpr AS (SELECT count(*) AS n FROM product p JOIN pg ON p.id_product_group = pg.id JOIN provider v ON p.id_supplier = v.id),
dc AS (SELECT count(*) AS n FROM shopper sh JOIN geo ON sh.id_district = geo.district_key JOIN ms ON sh.id_marital_status = ms.id),
db AS (SELECT count(*) AS n FROM branch b JOIN geo ON b.id_district = geo.district_key),
de AS (SELECT count(*) AS n FROM employee e JOIN dp ON e.id_department = dp.id),
acc AS (
  SELECT 'fact_sale' AS star_table, 'sale_item' AS base_table, (SELECT count(*) FROM sale_item) AS base_rows,
         (SELECT count(*) FROM sale_item si WHERE si.id_sale IN (SELECT id FROM sale) AND si.id_product IN (SELECT id FROM product)) AS kept_rows,
         (SELECT n FROM fs) AS output_rows
  UNION ALL
  SELECT 'dim_product', 'product', (SELECT count(*) FROM product),
         (SELECT count(*) FROM product p WHERE p.id_product_group IN (SELECT id FROM pg) AND p.id_supplier IN (SELECT id FROM provider)),
         (SELECT n FROM dpr)
  UNION ALL
  SELECT 'dim_customer', 'shopper', (SELECT count(*) FROM shopper),
         (SELECT count(*) FROM shopper sh WHERE sh.id_district IN (SELECT district_key FROM geo) AND sh.id_marital_status IN (SELECT id FROM ms)),
         (SELECT n FROM dc)
  UNION ALL
  SELECT 'dim_branch', 'branch', (SELECT count(*) FROM branch),
         (SELECT count(*) FROM branch b WHERE b.id_district IN (SELECT district_key FROM geo)),
         (SELECT n FROM db)
  UNION ALL
  SELECT 'dim_employee', 'employee', (SELECT count(*) FROM employee),
         (SELECT count(*) FROM employee e WHERE e.id_department IN (SELECT id FROM dp)),
         (SELECT n FROM de))
SELECT star_table, base_table, base_rows, kept_rows, base_rows - kept_rows AS dropped_rows, output_rows FROM acc
