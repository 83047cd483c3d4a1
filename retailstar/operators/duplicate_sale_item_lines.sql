-- Sale lines stored two or more times with identical values.
SELECT id_sale, id_product, quantity, count(*) AS copies
FROM sale_item GROUP BY id_sale, id_product, quantity HAVING count(*) >= 2
