-- Sale lines whose sale or product does not exist.
SELECT si.id_sale, si.id_product, si.quantity,
       CASE WHEN NOT EXISTS (SELECT 1 FROM sale s WHERE s.id = si.id_sale)
             AND NOT EXISTS (SELECT 1 FROM product p WHERE p.id = si.id_product) THEN 'no_sale_no_product'
            WHEN NOT EXISTS (SELECT 1 FROM sale s WHERE s.id = si.id_sale) THEN 'no_sale'
            ELSE 'no_product' END AS reason
FROM sale_item si
WHERE NOT EXISTS (SELECT 1 FROM sale s WHERE s.id = si.id_sale)
   OR NOT EXISTS (SELECT 1 FROM product p WHERE p.id = si.id_product)
