-- Each product with its group name and supplier name.
SELECT p.id AS product_key, p.name AS product_name, pg.name AS product_group_name,
       s.name AS supplier_name
FROM product p
JOIN (SELECT id, name FROM ref_code WHERE code_set = 'product_group') pg ON p.id_product_group = pg.id
JOIN provider s ON p.id_supplier = s.id
