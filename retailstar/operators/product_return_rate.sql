-- Per product: lines, return lines, quantities sold and returned, and the return rate.
WITH f AS (SELECT s.id AS sale_key, s.id_customer AS customer_key, p.id AS product_key, si.quantity, si.quantity * p.sale_price AS amount_sale_price, s.sold_at FROM sale s JOIN sale_item si ON s.id = si.id_sale JOIN product p ON p.id = si.id_product)
SELECT product_key, count(*) AS lines, count(*) FILTER (WHERE quantity < 0) AS return_lines,
       CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS sold_quantity,
       CAST(coalesce(sum(-quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS returned_quantity,
       count(*) FILTER (WHERE quantity < 0) / count(*) AS return_rate
FROM f GROUP BY product_key
