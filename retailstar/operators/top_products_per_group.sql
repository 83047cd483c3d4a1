-- The ten best-selling products by revenue in each product group.
WITH f AS (SELECT s.id AS sale_key, s.id_customer AS customer_key, s.id_branch AS branch_key, s.id_employee AS employee_key, p.id AS product_key, si.quantity, p.cost_price, p.sale_price, si.quantity * p.cost_price AS amount_cost_price, si.quantity * p.sale_price AS amount_sale_price, s.sold_at, p.id_product_group, p.id_supplier FROM sale s JOIN sale_item si ON s.id = si.id_sale JOIN product p ON p.id = si.id_product),
r AS (SELECT product_key, sum(amount_sale_price) AS revenue FROM f GROUP BY product_key),
j AS (SELECT p.id_product_group AS product_group_id, r.product_key, p.name AS product_name, r.revenue,
             row_number() OVER (PARTITION BY p.id_product_group ORDER BY r.revenue DESC, r.product_key) AS rn
      FROM r JOIN product p ON p.id = r.product_key WHERE r.revenue IS NOT NULL)
SELECT product_group_id, CAST(rn AS INTEGER) AS rank, product_key, product_name, revenue
FROM j WHERE rn <= 10
