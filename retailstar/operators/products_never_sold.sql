-- Catalogue products that appear in no fact line.
SELECT p.id, p.name, p.id_product_group FROM product p
WHERE NOT EXISTS (SELECT 1 FROM sale_item si JOIN sale s ON s.id = si.id_sale WHERE si.id_product = p.id)
