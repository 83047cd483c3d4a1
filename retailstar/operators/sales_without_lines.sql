-- Sales with no line in sale_item.
SELECT DISTINCT id, id_customer, id_branch, sold_at FROM sale s
WHERE NOT EXISTS (SELECT 1 FROM sale_item si WHERE si.id_sale = s.id)
